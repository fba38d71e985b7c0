-- uses: extracted_logs
SELECT row_number() OVER (ORDER BY device NULLS FIRST) AS id_dim_device, device
FROM extracted_logs
GROUP BY device
