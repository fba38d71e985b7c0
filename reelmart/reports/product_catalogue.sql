-- uses: customer_lines
WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code, detail) AS same_detail,
           count(*) OVER (PARTITION BY stock_code, unit_price) AS same_price
    FROM customer_lines
    WHERE quantity > 0 AND stock_code IS NOT NULL
)
SELECT stock_code, count(*) AS sale_lines,
       min(invoice_date) AS first_sale, max(invoice_date) AS last_sale,
       first(detail ORDER BY same_detail DESC, detail) FILTER (detail IS NOT NULL) AS detail,
       first(unit_price ORDER BY same_price DESC, unit_price) FILTER (NOT isnan(unit_price))
           AS unit_price
FROM sales
GROUP BY stock_code
