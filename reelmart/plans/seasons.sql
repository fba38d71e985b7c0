-- The season of each month.
SELECT month, ['Winter', 'Spring', 'Summer', 'Autum', 'Winter'][month // 3 + 1] AS season
FROM range(1, 13) AS months(month)
