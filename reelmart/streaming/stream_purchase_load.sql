-- uses: read_purchase_files
SELECT * REPLACE (
    unit_price::FLOAT AS unit_price, try_cast(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id
)
FROM read_purchase_files
WHERE try_cast(trunc(customer_id) AS BIGINT) IS NOT NULL
