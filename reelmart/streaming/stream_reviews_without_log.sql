SELECT id_review, cid, landed_at
FROM movie_reviews AS r
WHERE id_review IS NOT NULL AND NOT EXISTS (
    FROM log_reviews AS l
    WHERE l.id_review = r.id_review
      AND l.landed_at BETWEEN r.landed_at - INTERVAL 168 HOURS AND r.landed_at + INTERVAL 168 HOURS
)
