-- uses: customer_lines
SELECT invoice_date::DATE - age::INTEGER AS window_start, country, count(*) AS purchase_lines,
       coalesce(fsum(amount), 0) AS revenue
FROM (SELECT *, unnest(range(7)) AS age FROM customer_lines)
WHERE landed_at <= invoice_date + INTERVAL 168 HOURS
GROUP BY window_start, country
