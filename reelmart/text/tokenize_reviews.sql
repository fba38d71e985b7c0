SELECT cid, id_review,
       if(regexp_full_match(review_str, '[ \t\n\v\f\r]+'), [], regexp_split_to_array(
           regexp_replace(lower(review_str), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]'
       )) AS words
FROM movie_reviews
