-- Follows the units that each customer holds line by line, with a day's sales before its returns.
-- uses: customer_lines
WITH holders AS (
    SELECT stock_code, sum(greatest(quantity, 0)) AS sold, -sum(least(quantity, 0)) AS returned,
           list_reduce(
               list(quantity::BIGINT ORDER BY invoice_date::DATE, quantity DESC),
               lambda held, units: greatest(held + units, 0),
               0::BIGINT
           ) AS still_held
    FROM customer_lines
    WHERE stock_code IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY stock_code, customer_id
)
SELECT stock_code, sum(sold)::BIGINT AS sold_units, sum(returned)::BIGINT AS returned_units,
       sum(returned - (sold - still_held))::BIGINT AS unmatched_units,
       sum(returned) / nullif(sum(sold), 0) AS return_rate
FROM holders
GROUP BY stock_code
