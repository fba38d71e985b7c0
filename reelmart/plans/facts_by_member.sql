-- The fact measures by their definition: sums over every log, review and purchase triple.
-- uses: review_log_pairs, purchase_export_job
SELECT log_date, device, location, os,
       fsum(quantity * unit_price) AS amount_spent,
       sum(positive_review)::BIGINT AS review_score,
       count(*) AS review_count
FROM review_log_pairs JOIN purchase_export_job ON customer_id = cid
WHERE log_date IS NOT NULL AND device IS NOT NULL AND location IS NOT NULL AND os IS NOT NULL
GROUP BY ALL
