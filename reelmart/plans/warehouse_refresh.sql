-- uses: review_log_pairs, customer_lines
WITH triples AS (
    SELECT log_date, device, location, os, positive_review,
           quantity * stored_price::VARCHAR::DOUBLE AS spent,
           greatest(review_landed_at, log_landed_at, landed_at) < '2022-07-01' AS early
    FROM review_log_pairs JOIN customer_lines ON customer_id = cid
    WHERE log_date IS NOT NULL AND device IS NOT NULL AND location IS NOT NULL AND os IS NOT NULL
)
SELECT log_date, device, location, os, if(bool_or(early), 'changed', 'added') AS change,
       fsum(spent) AS amount_spent,
       sum(positive_review)::BIGINT AS review_score,
       count(*) AS review_count,
       fsum(spent) FILTER (early) AS old_amount_spent,
       (sum(positive_review) FILTER (early))::BIGINT AS old_review_score,
       nullif(count(*) FILTER (early), 0) AS old_review_count
FROM triples
GROUP BY log_date, device, location, os
HAVING NOT bool_and(early)
