-- uses: csv_records
SELECT file_id, fields[1] AS invoice_number, fields[2] AS stock_code, fields[3] AS detail,
       try_cast(fields[4] AS INTEGER) AS quantity,
       try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS invoice_date,
       try_cast(fields[6] AS DOUBLE) AS unit_price,
       try_cast(fields[7] AS DOUBLE) AS customer_id,
       fields[8] AS country
FROM csv_records
WHERE feed = 'user_purchase' AND len(fields) = 8
  AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?\d+') AND quantity IS NOT NULL)
  AND (fields[5] IS NULL OR strftime(invoice_date, '%Y-%m-%d %H:%M:%S') = fields[5])
  AND regexp_full_match(coalesce(fields[6], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND regexp_full_match(coalesce(fields[7], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
