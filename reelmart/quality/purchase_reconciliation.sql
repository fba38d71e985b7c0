WITH lines AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, quantity,
           if(NOT isnan(quantity * unit_price), quantity * unit_price, 0) AS amount,
           try_cast(trunc(customer_id) AS BIGINT) IS NULL AS dropped
    FROM user_purchase
)
SELECT invoice_month, count(*) AS raw_lines, fsum(amount) AS raw_amount,
       count(*) FILTER (dropped) AS dropped_lines, fsum(if(dropped, amount, 0)) AS dropped_amount,
       count(*) FILTER (NOT dropped) AS loaded_lines,
       coalesce(sum(quantity) FILTER (NOT dropped), 0)::BIGINT AS loaded_units
FROM lines
GROUP BY invoice_month
