-- The finite measure cells of the till records.
SELECT row_id, column_name, value
FROM (SELECT * REPLACE (customer_age::DOUBLE AS customer_age, quantity::DOUBLE AS quantity) FROM retail_train)
UNPIVOT (value FOR column_name IN (
    customer_age, quantity, unit_price, discount_rate, store_rating, total_sales))
WHERE isfinite(value)
