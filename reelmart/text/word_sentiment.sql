-- uses: flagged_reviews
SELECT word, count(*) AS reviews, sum(positive_review)::BIGINT AS positive_reviews,
       avg(positive_review) / (SELECT nullif(avg(positive_review), 0) FROM flagged_reviews) AS lift
FROM (SELECT positive_review, unnest(list_distinct(words)) AS word FROM flagged_reviews)
WHERE word <> 'good' AND word NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY word
HAVING count(*) >= 5
