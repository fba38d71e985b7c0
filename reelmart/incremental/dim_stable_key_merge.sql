-- uses: log_members
WITH members AS (
    SELECT dimension, member,
           CASE WHEN min(landed_at) < '2022-01-01' THEN 1
                WHEN min(landed_at) < '2022-07-01' THEN 2 ELSE 3 END AS delivery
    FROM log_members
    GROUP BY dimension, member
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY delivery, member NULLS FIRST)
           AS member_id,
       member, delivery
FROM members
