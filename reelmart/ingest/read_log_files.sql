-- uses: csv_records
SELECT file_id, fields[1] AS id_review, fields[2] AS log
FROM csv_records
WHERE feed = 'log_reviews' AND len(fields) = 2
