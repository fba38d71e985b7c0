-- uses: facts_by_member, dim_spelling_variants
SELECT log_date,
       coalesce(devices.preferred, device) AS device,
       coalesce(places.preferred, location) AS location,
       coalesce(systems.preferred, os) AS os,
       fsum(amount_spent) AS amount_spent,
       sum(review_score)::BIGINT AS review_score,
       sum(review_count)::BIGINT AS review_count
FROM facts_by_member
LEFT JOIN dim_spelling_variants AS devices ON devices.dimension = 'device'
    AND devices.member = device
LEFT JOIN dim_spelling_variants AS places ON places.dimension = 'location'
    AND places.member = location
LEFT JOIN dim_spelling_variants AS systems ON systems.dimension = 'os' AND systems.member = os
GROUP BY 1, 2, 3, 4
