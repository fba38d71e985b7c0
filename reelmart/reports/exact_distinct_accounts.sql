-- The true numbers that the account summaries estimate.
-- uses: review_log_pairs
SELECT location, date_trunc('month', log_date)::DATE AS log_month, count(DISTINCT cid) AS accounts
FROM review_log_pairs
WHERE cid IS NOT NULL AND location IS NOT NULL AND log_date IS NOT NULL
GROUP BY CUBE (location, log_month)
HAVING count(*) > 0
