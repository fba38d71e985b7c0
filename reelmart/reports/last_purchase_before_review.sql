-- uses: dated_reviews, customer_lines
WITH matched AS (
    SELECT id_review, cid, log_date,
           max({'date': invoice_date, 'number': invoice_number}) FILTER (quantity > 0) AS sale
    FROM dated_reviews
    LEFT JOIN (
        SELECT DISTINCT customer_id, invoice_date, invoice_number, 1 AS quantity
        FROM customer_lines
        WHERE quantity > 0 AND invoice_number IS NOT NULL
    ) ON customer_id = cid AND invoice_date::DATE <= log_date
    GROUP BY id_review, cid, log_date
)
SELECT id_review, cid, log_date, sale.number AS invoice_number, sale.date AS invoice_date,
       (log_date - sale.date::DATE)::INTEGER AS days_since
FROM matched
