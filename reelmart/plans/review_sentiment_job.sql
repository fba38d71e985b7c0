-- uses: flagged_reviews
SELECT cid, id_review, positive_review FROM flagged_reviews
