-- uses: tokenize_reviews
SELECT cid, id_review, list_filter(words, lambda token: NOT list_contains(stop_list, token))
    AS clean_words
FROM (SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM tokenize_reviews)
