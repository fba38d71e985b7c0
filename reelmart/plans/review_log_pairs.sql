-- Every review row with every log row of the same id.
-- uses: flagged_reviews, extracted_logs
SELECT id_review, cid, positive_review, log_date, device, os, location, ip, phone_number,
       flagged_reviews.landed_at AS review_landed_at, extracted_logs.landed_at AS log_landed_at
FROM flagged_reviews JOIN extracted_logs USING (id_review)
