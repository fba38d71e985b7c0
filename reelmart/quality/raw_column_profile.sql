WITH texts(table_name, column_name, cells) AS (
    SELECT 'movie_reviews', 'cid', list(cid) FROM movie_reviews
    UNION ALL SELECT 'movie_reviews', 'id_review', list(id_review) FROM movie_reviews
    UNION ALL SELECT 'movie_reviews', 'review_str', list(review_str) FROM movie_reviews
    UNION ALL SELECT 'log_reviews', 'id_review', list(id_review) FROM log_reviews
    UNION ALL SELECT 'log_reviews', 'log', list(log) FROM log_reviews
    UNION ALL SELECT 'user_purchase', 'invoice_number', list(invoice_number) FROM user_purchase
    UNION ALL SELECT 'user_purchase', 'stock_code', list(stock_code) FROM user_purchase
    UNION ALL SELECT 'user_purchase', 'detail', list(detail) FROM user_purchase
    UNION ALL SELECT 'user_purchase', 'country', list(country) FROM user_purchase
),
numbers(column_name, cells) AS (
    SELECT 'quantity', list(quantity::DOUBLE) FROM user_purchase
    UNION ALL SELECT 'invoice_date', list(epoch_us(invoice_date)::DOUBLE) FROM user_purchase
    UNION ALL SELECT 'unit_price', list(unit_price) FROM user_purchase
    UNION ALL SELECT 'customer_id', list(customer_id) FROM user_purchase
)
SELECT table_name, column_name, measured.*
FROM texts, LATERAL (
    SELECT count(*) AS row_count, count(*) FILTER (cell IS NULL) AS missing,
           count(DISTINCT cell) AS distinct_values,
           count(*) FILTER (regexp_full_match(cell, '[ \t\n\v\f\r]*')) AS blank,
           max(length(cell))::INTEGER AS max_length
    FROM unnest(cells) AS listed(cell)
) AS measured
UNION ALL
SELECT 'user_purchase', column_name, measured.*, NULL, NULL
FROM numbers, LATERAL (
    SELECT count(*), count(*) FILTER (cell IS NULL OR isnan(cell)),
           count(DISTINCT cell) FILTER (NOT isnan(cell))
    FROM unnest(cells) AS listed(cell)
) AS measured
