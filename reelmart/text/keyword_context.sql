-- uses: flagged_reviews
SELECT form, previous_word, count(*) AS occurrences, form = 'good' AS seen_by_rule
FROM (SELECT unnest(words) AS form, unnest([''] || words) AS previous_word FROM flagged_reviews)
WHERE regexp_full_match(form, '[[:punct:]]*good[[:punct:]]*')
GROUP BY form, previous_word
