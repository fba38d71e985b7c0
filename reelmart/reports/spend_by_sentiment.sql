-- uses: flagged_reviews, customer_lines
WITH buyers AS (
    SELECT coalesce(fsum(amount), 0) AS spend,
           (SELECT avg(positive_review) FROM flagged_reviews WHERE cid = customer_id) AS share
    FROM customer_lines
    GROUP BY customer_id
)
SELECT CASE WHEN share IS NULL THEN 'no_reviews' WHEN share = 1 THEN 'all_positive'
            WHEN share = 0 THEN 'none_positive' ELSE 'mixed' END AS segment,
       count(*) AS customers, fsum(spend) AS total_spend, avg(spend) AS mean_spend,
       median(spend) AS median_spend
FROM buyers
GROUP BY segment
