-- Every log row once per dimension, with its value as text.
-- uses: extracted_logs
SELECT landed_at,
       unnest(['date', 'device', 'location', 'os']) AS dimension,
       unnest([log_date::VARCHAR, device, location, os]) AS member
FROM extracted_logs
