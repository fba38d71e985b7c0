-- uses: current_reviews, extracted_logs, customer_lines
WITH current_logs AS (
    SELECT * FROM extracted_logs
    QUALIFY row_number() OVER (PARTITION BY id_review
        ORDER BY landed_at DESC, log DESC NULLS LAST) = 1
),
kept AS (
    SELECT log_date, device, location, os, positive_review,
           (SELECT fsum(amount) FROM customer_lines WHERE customer_id = cid)
               / count(*) OVER (PARTITION BY cid) AS share
    FROM current_reviews JOIN current_logs USING (id_review)
    WHERE (log_date || device || location || os) IS NOT NULL
)
SELECT log_date, device, location, os, coalesce(fsum(share), 0) AS amount_spent,
       sum(positive_review)::BIGINT AS review_score, count(*) AS review_count
FROM kept
GROUP BY ALL
