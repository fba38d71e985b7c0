-- uses: extracted_logs
SELECT id_review, log, landed_at,
       CASE WHEN id_review IS NULL THEN 'no_id'
            WHEN coalesce(log, '') = '' THEN 'no_document'
            WHEN NOT well_formed THEN 'malformed_xml'
            WHEN date_text IS NULL THEN 'no_date'
            WHEN log_date IS NULL THEN 'bad_date'
            WHEN device IS NULL THEN 'no_device'
            WHEN location IS NULL THEN 'no_location'
            WHEN os IS NULL THEN 'no_os' END AS reason
FROM extracted_logs
WHERE reason IS NOT NULL
