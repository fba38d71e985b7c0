-- uses: extracted_logs, seasons
SELECT row_number() OVER (ORDER BY log_date NULLS FIRST) AS id_dim_date, log_date,
       day(log_date) AS day, month, year(log_date) AS year, coalesce(season, 'Winter') AS season
FROM extracted_logs LEFT JOIN seasons ON month = month(log_date)
GROUP BY log_date, month, seasons.season
