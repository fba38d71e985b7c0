-- uses: extracted_logs
SELECT row_number() OVER (ORDER BY os NULLS FIRST) AS id_dim_os, os
FROM extracted_logs
GROUP BY os
