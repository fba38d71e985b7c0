-- uses: basket_items
WITH RECURSIVE items AS (
    SELECT *, (SELECT count(DISTINCT invoice_number) FROM basket_items) AS n FROM basket_items
),
held AS (
    SELECT invoice_number, [stock_code] AS stock_codes, n FROM items
    UNION ALL
    SELECT invoice_number, list_append(held.stock_codes, stock_code), items.n
    FROM held JOIN items USING (invoice_number)
    WHERE stock_code > held.stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY held.stock_codes, stock_code) >= greatest(10, items.n / 500)
)
SELECT stock_codes, count(*) AS baskets, count(*) / n AS support
FROM held
WHERE len(stock_codes) > 1
GROUP BY stock_codes, n
