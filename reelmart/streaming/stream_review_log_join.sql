-- uses: review_log_pairs
SELECT * EXCLUDE (ip, phone_number)
FROM review_log_pairs
WHERE log_landed_at
    BETWEEN review_landed_at - INTERVAL 168 HOURS AND review_landed_at + INTERVAL 168 HOURS
