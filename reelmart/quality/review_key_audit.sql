WITH both_feeds AS (
    SELECT id_review, true AS is_review, [cid, review_str] AS content FROM movie_reviews
    UNION ALL SELECT id_review, false, [log] FROM log_reviews
)
SELECT id_review,
       count(*) FILTER (is_review) AS review_rows,
       count(*) FILTER (NOT is_review) AS log_rows,
       count(DISTINCT content) FILTER (is_review) AS review_versions,
       count(DISTINCT content) FILTER (NOT is_review) AS log_versions,
       review_rows * log_rows AS joined_rows
FROM both_feeds
WHERE id_review IS NOT NULL
GROUP BY id_review
HAVING review_rows <> 1 OR log_rows <> 1
