-- uses: current_reviews
SELECT date_trunc('quarter', landed_at)::DATE AS landed_quarter,
       count(*) FILTER (positive_review = 1 AND liked = 1) AS true_positives,
       count(*) FILTER (positive_review = 1 AND liked = 0) AS false_positives,
       count(*) FILTER (positive_review = 0 AND liked = 1) AS false_negatives,
       count(*) FILTER (positive_review = 0 AND liked = 0) AS true_negatives,
       avg((positive_review = liked)::INTEGER) AS accuracy,
       avg(liked) FILTER (positive_review = 1) AS precision,
       avg(positive_review) FILTER (liked = 1) AS recall
FROM current_reviews JOIN review_labels USING (id_review)
WHERE liked IN (0, 1)
GROUP BY landed_quarter
