-- The distinct products sold on each invoice.
-- uses: customer_lines
SELECT DISTINCT invoice_number, stock_code
FROM customer_lines
WHERE quantity > 0 AND invoice_number IS NOT NULL AND stock_code IS NOT NULL
