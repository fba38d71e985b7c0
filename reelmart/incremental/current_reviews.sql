-- The latest row of each review id.
-- uses: flagged_reviews
SELECT *, min(landed_at) OVER (PARTITION BY id_review) AS first_landed_at
FROM flagged_reviews
WHERE id_review IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_review ORDER BY landed_at DESC, review_str DESC NULLS LAST, cid DESC NULLS LAST
)
