-- uses: customer_lines, seasons
WITH sold AS (
    SELECT year(invoice_date)::INTEGER AS year, season, stock_code,
           sum(quantity)::BIGINT AS units, coalesce(fsum(amount), 0) AS revenue
    FROM customer_lines JOIN seasons ON month = month(invoice_date)
    WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT year, season,
       (row_number() OVER (PARTITION BY year, season ORDER BY units DESC, stock_code))::INTEGER
           AS rank,
       stock_code, units, revenue
FROM sold
QUALIFY rank <= 10
