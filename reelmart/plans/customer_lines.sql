-- The purchase lines with a usable customer, their amount, and their price as it is stored.
SELECT * REPLACE (try_cast(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id),
       if(isnan(quantity * unit_price), NULL, quantity * unit_price) AS amount,
       if(isnan(unit_price), NULL, unit_price)::FLOAT AS stored_price
FROM user_purchase
WHERE try_cast(trunc(customer_id) AS BIGINT) IS NOT NULL
