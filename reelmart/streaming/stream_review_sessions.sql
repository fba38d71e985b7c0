-- uses: flagged_reviews
WITH gaps AS (
    SELECT *, landed_at > lag(landed_at) OVER (PARTITION BY cid ORDER BY landed_at)
        + INTERVAL 2 HOURS
              AS after_gap
    FROM flagged_reviews
    WHERE cid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cid ORDER BY landed_at)
        AS session FROM gaps
)
SELECT cid, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(*) AS reviews, sum(positive_review)::BIGINT AS positive_reviews
FROM numbered
GROUP BY cid, session
