-- uses: customer_lines
SELECT invoice_number, stock_code, detail, quantity, invoice_date, stored_price AS unit_price,
       customer_id, country
FROM customer_lines
