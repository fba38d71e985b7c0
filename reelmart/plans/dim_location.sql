-- uses: extracted_logs
SELECT row_number() OVER (ORDER BY location NULLS FIRST) AS id_dim_location, location
FROM extracted_logs
GROUP BY location
