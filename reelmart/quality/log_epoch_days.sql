-- uses: extracted_logs
SELECT (log_date - DATE '1970-01-01')::INTEGER AS epoch_day, log_date, count(*) AS logs
FROM extracted_logs
GROUP BY log_date
