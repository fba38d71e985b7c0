-- uses: warehouse_build
SELECT CASE grouping(year, season, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'season' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, season, month, fsum(amount_spent) AS amount_spent,
       sum(review_score)::BIGINT AS review_score, sum(review_count)::BIGINT AS review_count,
       sum(review_score) / sum(review_count) AS positive_share
FROM (SELECT *, year(log_date) AS year, month(log_date) AS month FROM warehouse_build)
GROUP BY ROLLUP (year, season, month)
HAVING count(*) > 0
