-- uses: flagged_reviews, extracted_logs, customer_lines
WITH judged AS (
    SELECT date_trunc('month', landed_at)::DATE AS landed_month, positive_review,
           CASE WHEN id_review IS NULL THEN 'no_id'
                WHEN NOT EXISTS (FROM extracted_logs AS l WHERE l.id_review = r.id_review)
                    THEN 'no_log'
                WHEN NOT EXISTS (
                    FROM extracted_logs AS l
                    WHERE l.id_review = r.id_review
                        AND (log_date || device || location || os) IS NOT NULL
                ) THEN 'incomplete_log'
                WHEN cid IS NULL THEN 'no_customer'
                WHEN NOT EXISTS (FROM customer_lines WHERE customer_id = cid) THEN 'no_purchase'
                ELSE 'counted' END AS outcome
    FROM flagged_reviews AS r
)
SELECT landed_month, outcome, count(*) AS reviews, sum(positive_review)::BIGINT AS positive_reviews
FROM judged
GROUP BY ALL
