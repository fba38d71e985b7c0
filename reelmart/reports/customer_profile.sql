-- uses: review_log_pairs, customer_lines
WITH written AS (
    SELECT cid AS customer_id, count(*) AS reviews, sum(positive_review)::BIGINT AS positive_reviews
    FROM flagged_reviews
    WHERE cid IS NOT NULL
    GROUP BY cid
),
devices AS (
    SELECT cid AS customer_id, device AS main_device
    FROM review_log_pairs
    WHERE device IS NOT NULL
    GROUP BY cid, device
    QUALIFY row_number() OVER (PARTITION BY cid ORDER BY count(*) DESC, device) = 1
),
bought AS (
    SELECT customer_id, count(*) AS lines, count(DISTINCT invoice_number) AS invoices,
           fsum(amount) AS amount_spent,
           min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
    FROM customer_lines
    GROUP BY customer_id
)
SELECT customer_id, coalesce(reviews, 0) AS reviews,
       coalesce(positive_reviews, 0) AS positive_reviews, main_device,
       coalesce(lines, 0) AS purchase_lines, coalesce(invoices, 0) AS invoices,
       amount_spent, first_purchase, last_purchase
FROM written LEFT JOIN devices USING (customer_id) FULL JOIN bought USING (customer_id)
