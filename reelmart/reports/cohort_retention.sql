-- uses: customer_lines
WITH sales AS (
    SELECT customer_id, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM customer_lines
    WHERE quantity > 0 AND invoice_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
