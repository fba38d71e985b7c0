-- Every log row with the text of the first element at each field's path.
-- uses: log_elements
WITH fields AS (
    SELECT document,
           arg_min_null(text, place) FILTER (path = 'log/logDate') AS date_text,
           arg_min_null(text, place) FILTER (path = 'log/device') AS device,
           arg_min_null(text, place) FILTER (path = 'log/os') AS os,
           arg_min_null(text, place) FILTER (path = 'log/location') AS location,
           arg_min_null(text, place) FILTER (path = 'log/ipAddress') AS ip,
           arg_min_null(text, place) FILTER (path = 'log/phoneNumber') AS phone_number
    FROM log_elements
    GROUP BY document
)
SELECT log_reviews.*, fields.* EXCLUDE (document),
       coalesce(md5(log) IN (SELECT document FROM log_documents), false) AS well_formed,
       CASE WHEN regexp_full_match(date_text, '\d\d-\d\d-\d{4}') AND date_text NOT LIKE '%0000'
            THEN try_strptime(date_text, '%m-%d-%Y')::DATE END AS log_date
FROM log_reviews LEFT JOIN fields ON md5(log) = document
