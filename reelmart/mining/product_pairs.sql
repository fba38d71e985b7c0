-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS holding FROM basket_items)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS baskets,
       count(*) / a.holding AS confidence,
       count(*) / a.holding / (b.holding / (SELECT count(DISTINCT invoice_number) FROM items))
           AS lift
FROM items AS a JOIN items AS b ON a.invoice_number = b.invoice_number
    AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holding, b.holding
HAVING count(*) >= 5
