-- uses: extracted_logs
SELECT id_review, log_date, device, os, location, ip, phone_number FROM extracted_logs
