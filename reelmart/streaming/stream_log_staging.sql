-- uses: extracted_logs
SELECT DISTINCT ON (id_review, log) id_review, log_date, device, os, location, ip, phone_number
FROM extracted_logs
