-- uses: flagged_reviews
SELECT date_trunc('month', landed_at)::DATE AS landed_month, term, count(*) AS reviews,
       count(*) FILTER (
           list_contains(words, term) AND term NOT IN (SELECT lower(word) FROM stop_words)
       ) AS mentions,
       count(*) FILTER (
           list_contains(words, term) AND term NOT IN (SELECT lower(word) FROM stop_words)
       ) / count(*) AS mention_share
FROM (SELECT *, unnest(['good', 'great', 'bad', 'boring', 'not']) AS term FROM flagged_reviews)
GROUP BY landed_month, term
