-- uses: customer_lines
SELECT customer_id, quantity::BIGINT AS quantity, stored_price::VARCHAR::DOUBLE AS unit_price
FROM customer_lines
