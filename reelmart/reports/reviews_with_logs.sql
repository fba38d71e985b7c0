-- uses: review_log_pairs
SELECT * EXCLUDE (review_landed_at, log_landed_at) FROM review_log_pairs
