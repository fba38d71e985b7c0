-- uses: review_log_pairs
SELECT location, count(*) AS reviews,
       avg(positive_review) FILTER (month(log_date) IN (3, 4, 5)) AS spring_share,
       avg(positive_review) FILTER (month(log_date) IN (6, 7, 8)) AS summer_share,
       avg(positive_review) FILTER (month(log_date) IN (9, 10, 11)) AS autum_share,
       avg(positive_review) FILTER (month(log_date) IN (12, 1, 2)) AS winter_share
FROM review_log_pairs
WHERE log_date IS NOT NULL AND location IS NOT NULL
GROUP BY location
