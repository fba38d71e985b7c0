-- uses: review_log_pairs, customer_lines
WITH reviewed AS (
    SELECT cid AS customer_id, count(*) AS review_pairs
    FROM review_log_pairs
    WHERE (log_date || device || location || os) IS NOT NULL
    GROUP BY cid
)
SELECT customer_id, review_pairs, count(*) AS purchase_lines,
       review_pairs * purchase_lines AS joined_rows,
       fsum(amount) AS true_spend, true_spend * review_pairs AS reported_spend
FROM reviewed JOIN customer_lines USING (customer_id)
GROUP BY customer_id, review_pairs
