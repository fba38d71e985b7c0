-- Every review row with its non-empty tokens and the keyword flag.
SELECT *, coalesce(list_contains(words, 'good'), false)::INTEGER AS positive_review
FROM (
    SELECT *, regexp_extract_all(lower(review_str), '[^ \t\n\v\f\r]+') AS words
    FROM movie_reviews
)
