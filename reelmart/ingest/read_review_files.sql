-- uses: csv_records
SELECT file_id, fields[1] AS cid, fields[2] AS id_review, fields[3] AS review_str
FROM csv_records
WHERE feed = 'movie_reviews' AND len(fields) = 3
