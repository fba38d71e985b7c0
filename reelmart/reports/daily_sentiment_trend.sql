-- uses: review_log_pairs
WITH aged AS (
    SELECT days.device, days.log_date, days.log_date - pairs.log_date AS age, positive_review
    FROM (SELECT DISTINCT device, log_date FROM review_log_pairs) AS days
    JOIN review_log_pairs AS pairs
        ON days.device = pairs.device AND days.log_date - pairs.log_date BETWEEN 0 AND 13
)
SELECT device, log_date, count(*) FILTER (age = 0) AS reviews,
       count(*) FILTER (age = 0 AND positive_review = 1) AS positive_reviews,
       count(*) FILTER (age < 7) AS reviews_7d,
       avg(positive_review) FILTER (age < 7) AS share_7d,
       avg(positive_review) FILTER (age >= 7) AS previous_share_7d
FROM aged
GROUP BY device, log_date
