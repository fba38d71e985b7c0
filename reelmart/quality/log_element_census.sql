-- uses: log_elements
WITH per_document AS (
    SELECT document, path, count(*) AS seen, count_if(text IS NULL AND NOT has_children) AS empty
    FROM log_elements
    GROUP BY ALL
)
SELECT path, count(*) AS documents, sum(seen)::BIGINT AS elements,
       count(*) FILTER (seen > 1) AS repeated_in, sum(empty)::BIGINT AS empty_elements,
       min(landed_at) AS first_landed_at
FROM per_document JOIN log_reviews ON document = md5(log)
GROUP BY path
