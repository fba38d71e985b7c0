-- uses: csv_records, read_purchase_files
WITH counted AS (
    SELECT file_id, feed,
           CASE feed WHEN 'movie_reviews' THEN 3 WHEN 'log_reviews' THEN 2
               WHEN 'user_purchase' THEN 8
           END AS width,
           (SELECT count(*) FROM csv_records AS r WHERE r.file_id = f.file_id) AS found,
           (SELECT list(len(fields)) FROM csv_records AS r WHERE r.file_id = f.file_id) AS widths,
           (SELECT count(*) FROM read_purchase_files AS p WHERE p.file_id = f.file_id) AS typed,
           (SELECT count(try_cast(trunc(customer_id) AS BIGINT))
            FROM read_purchase_files AS p WHERE p.file_id = f.file_id) AS with_customer
    FROM raw_files AS f
),
funnel AS (
    SELECT file_id, feed, found,
           coalesce(len(list_filter(widths, lambda size: size = width)), 0) AS fitting,
           if(feed = 'user_purchase', typed, fitting) AS readable,
           if(feed = 'user_purchase', with_customer, fitting) AS loaded
    FROM counted
    WHERE width IS NOT NULL
)
SELECT file_id, feed, found AS records, found - fitting AS wrong_field_count,
       fitting - readable AS unreadable_values, readable - loaded AS no_customer, loaded
FROM raw_files LEFT JOIN funnel USING (file_id, feed)
