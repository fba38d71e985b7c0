-- uses: review_log_pairs
SELECT ip, log_date, count(DISTINCT cid) AS accounts, count(DISTINCT id_review) AS reviews,
       count(DISTINCT id_review) FILTER (positive_review = 1) AS positive_reviews,
       count(*) OVER (PARTITION BY ip) AS burst_days
FROM review_log_pairs
WHERE ip IS NOT NULL AND log_date IS NOT NULL AND cid IS NOT NULL
GROUP BY ip, log_date
HAVING count(DISTINCT cid) >= 3
