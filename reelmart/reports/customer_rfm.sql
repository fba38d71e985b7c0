-- uses: customer_lines
WITH buyers AS (
    SELECT customer_id,
           ((max(max(invoice_date)) OVER ())::DATE - max(invoice_date)::DATE)::INTEGER
               AS recency_days,
           count(DISTINCT invoice_number) AS frequency, coalesce(fsum(amount), 0) AS monetary,
           count(*) OVER () AS n
    FROM customer_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(monetary, 2)) - 1) // n)::INTEGER AS m_score
FROM buyers
