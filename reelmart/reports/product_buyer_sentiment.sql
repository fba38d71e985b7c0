-- uses: flagged_reviews, customer_lines
SELECT stock_code, count(*) AS buyers, count(share) AS reviewing_buyers,
       avg(share) AS mean_positive_share
FROM (SELECT DISTINCT stock_code, customer_id FROM customer_lines WHERE quantity > 0)
LEFT JOIN (SELECT cid, avg(positive_review) AS share FROM flagged_reviews GROUP BY cid)
    ON cid = customer_id
WHERE stock_code IS NOT NULL
GROUP BY stock_code
