-- uses: review_log_pairs
WITH counted AS (
    SELECT year(log_date)::INTEGER AS year, location, count(DISTINCT id_review) AS reviews,
           count(DISTINCT id_review) FILTER (positive_review = 1) AS positive_reviews
    FROM review_log_pairs
    WHERE log_date IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY reviews DESC, location))::INTEGER
    AS rank,
       location, reviews, positive_reviews
FROM counted
QUALIFY rank <= 10
