-- Each country's invoice totals in ascending order, whose quantiles the report estimates.
-- uses: customer_lines
SELECT country, list(total ORDER BY total) AS totals
FROM (
    SELECT country, coalesce(fsum(amount), 0) AS total
    FROM customer_lines
    WHERE invoice_number IS NOT NULL
    GROUP BY country, invoice_number
)
GROUP BY country
