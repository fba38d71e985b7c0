-- uses: customer_lines
SELECT invoice_number, stock_code, detail, quantity, invoice_date, stored_price AS unit_price,
       customer_id, country, landed_at
FROM customer_lines
QUALIFY landed_at = min(landed_at) OVER (
    PARTITION BY invoice_number, stock_code, detail, quantity, invoice_date, stored_price,
                 customer_id, country
)
