-- uses: log_members
SELECT dimension, member, count(*) AS logs,
       first_value(member) OVER (variants ORDER BY count(*) DESC, member) AS preferred
FROM log_members
WHERE dimension <> 'date' AND member IS NOT NULL
GROUP BY dimension, member
WINDOW variants AS (PARTITION BY dimension, lower(nfc_normalize(trim(member, ' '))))
QUALIFY count(*) OVER variants > 1
