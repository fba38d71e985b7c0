-- uses: flagged_reviews, customer_lines
WITH written AS (
    SELECT cid, try_cast(trim(cid) AS DECIMAL(38, 0))::VARCHAR AS customer_id,
           count(*) AS reviews, sum(positive_review)::BIGINT AS positive_reviews
    FROM flagged_reviews
    WHERE regexp_full_match(cid, ' *\d+(\.0+)? *')
    GROUP BY cid
)
SELECT written.*, count(*) AS purchase_lines
FROM written JOIN customer_lines USING (customer_id)
WHERE cid != customer_id
GROUP BY ALL
