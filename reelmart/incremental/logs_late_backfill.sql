-- uses: extracted_logs
WITH staged AS (
    SELECT log_date, min(landed_at) < '2022-07-01' AS early
    FROM extracted_logs
    GROUP BY id_review, log_date, device, os, location, ip, phone_number
)
SELECT date_trunc('month', log_date)::DATE AS log_month, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (NOT early) AS rows_added, count(*) AS rows_after
FROM staged
GROUP BY log_month
