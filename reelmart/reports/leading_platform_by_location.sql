-- uses: extracted_logs
SELECT location, device, os, count(*) AS logs,
       (sum(count(*)) OVER (PARTITION BY location))::BIGINT AS location_logs,
       logs / location_logs AS share
FROM extracted_logs
WHERE (location || device || os) IS NOT NULL
GROUP BY location, device, os
QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, device, os) = 1
