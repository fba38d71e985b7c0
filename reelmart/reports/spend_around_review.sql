-- uses: dated_reviews, customer_lines
SELECT id_review, cid, log_date, positive_review,
       count(*) FILTER (invoice_date::DATE < log_date) AS lines_before,
       coalesce(fsum(amount) FILTER (invoice_date::DATE < log_date), 0) AS amount_before,
       count(*) FILTER (invoice_date::DATE > log_date) AS lines_after,
       coalesce(fsum(amount) FILTER (invoice_date::DATE > log_date), 0) AS amount_after
FROM dated_reviews
LEFT JOIN customer_lines ON customer_id = cid AND abs(invoice_date::DATE - log_date) <= 30
GROUP BY id_review, cid, log_date, positive_review
