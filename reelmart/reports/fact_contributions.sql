-- uses: review_log_pairs, purchase_export_job
WITH triples AS (
    SELECT log_date, device, location, os, id_review, cid,
           fsum(quantity * unit_price) AS amount_spent,
           sum(positive_review)::BIGINT AS review_score,
           count(*) AS review_count
    FROM review_log_pairs JOIN purchase_export_job ON customer_id = cid
    WHERE log_date IS NOT NULL AND device IS NOT NULL AND location IS NOT NULL AND os IS NOT NULL
    GROUP BY ALL
),
buyers AS (SELECT customer_id AS cid, count(*) AS purchase_lines
    FROM purchase_export_job GROUP BY 1)
SELECT log_date, device, location, os, id_review, cid, review_count // purchase_lines AS pairs,
       purchase_lines, amount_spent, review_score, review_count
FROM triples JOIN buyers USING (cid)
