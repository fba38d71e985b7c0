-- uses: current_reviews
SELECT id_review, cid, positive_review, first_landed_at, landed_at FROM current_reviews
