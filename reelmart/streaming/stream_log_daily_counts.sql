-- uses: extracted_logs
SELECT log_date, device, os, count(*) AS logs,
       count(*) FILTER (landed_at::DATE - log_date > 2) AS late_logs
FROM extracted_logs
GROUP BY ALL
