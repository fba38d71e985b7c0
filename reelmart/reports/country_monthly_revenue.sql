-- uses: customer_lines
WITH months AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS invoice_month,
           count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_number) AS invoices,
           coalesce(fsum(amount) FILTER (quantity > 0), 0) AS sold_amount,
           coalesce(fsum(amount) FILTER (quantity < 0), 0) AS returned_amount
    FROM customer_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sold_amount FROM months AS other
        WHERE other.country IS NOT DISTINCT FROM months.country
          AND other.invoice_month = months.invoice_month - INTERVAL 1 MONTH)
              AS previous_sold_amount,
       sum(sold_amount) OVER (PARTITION BY country, year(invoice_month) ORDER BY invoice_month)
           AS year_to_date
FROM months
