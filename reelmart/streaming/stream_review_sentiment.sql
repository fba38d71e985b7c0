-- uses: flagged_reviews
SELECT cid, id_review, positive_review, landed_at FROM flagged_reviews
