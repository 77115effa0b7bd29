-- The non-null text cells of the till records.
SELECT row_id, column_name, value
FROM retail_train UNPIVOT (value FOR column_name IN (
    branch, product_name, portion_size, topping_type, customer_gender, membership_status,
    payment_method, order_source, category, sales_region))
