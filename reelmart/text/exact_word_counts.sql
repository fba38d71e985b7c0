-- The true counts that the frequent-word sketch estimates.
-- uses: flagged_reviews
SELECT positive_review, word, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY positive_review))::BIGINT AS tokens
FROM (SELECT positive_review, unnest(words) AS word FROM flagged_reviews)
WHERE word NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY positive_review, word
