-- Each distinct review id, customer and log date.
-- uses: review_log_pairs
SELECT id_review, cid, log_date, max(positive_review) AS positive_review
FROM review_log_pairs
WHERE cid IS NOT NULL AND log_date IS NOT NULL
GROUP BY ALL
