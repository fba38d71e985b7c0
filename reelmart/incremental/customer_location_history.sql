-- uses: review_log_pairs
WITH days AS (
    SELECT cid, log_date, location
    FROM review_log_pairs
    WHERE cid IS NOT NULL AND log_date IS NOT NULL AND location IS NOT NULL
    GROUP BY cid, log_date, location
    QUALIFY row_number() OVER (PARTITION BY cid, log_date ORDER BY count(*) DESC, location) = 1
),
moves AS (
    SELECT * FROM days
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY cid ORDER BY log_date)
)
SELECT cid, (row_number() OVER by_day)::INTEGER AS version, location, log_date AS valid_from,
       lead(log_date) OVER by_day AS valid_to
FROM moves
WINDOW by_day AS (PARTITION BY cid ORDER BY log_date)
