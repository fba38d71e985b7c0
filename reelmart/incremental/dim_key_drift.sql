-- uses: log_members
WITH earlier AS (
    SELECT dimension, member, row_number() OVER (PARTITION BY dimension
        ORDER BY member NULLS FIRST) AS id
    FROM log_members
    WHERE landed_at < '2022-01-01'
    GROUP BY dimension, member
),
later AS (
    SELECT dimension, member, row_number() OVER (PARTITION BY dimension
        ORDER BY member NULLS FIRST) AS id
    FROM log_members
    GROUP BY dimension, member
)
SELECT earlier.dimension, earlier.member, earlier.id AS old_id, later.id AS new_id,
       holder.member AS now_means
FROM earlier
JOIN later ON earlier.dimension = later.dimension AND earlier.member IS NOT DISTINCT
    FROM later.member
JOIN later AS holder ON earlier.dimension = holder.dimension AND earlier.id = holder.id
WHERE earlier.id <> later.id
