-- uses: customer_lines
SELECT customer_id, count(*) AS purchase_lines, fsum(amount) AS amount_spent,
       max(invoice_date) AS last_purchase
FROM customer_lines
GROUP BY customer_id
