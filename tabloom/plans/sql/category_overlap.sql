WITH train AS (
    SELECT column_name, value FROM sales_texts
), test AS (
    SELECT column_name, value FROM retail_test UNPIVOT (value FOR column_name IN (
        branch, product_name, portion_size, topping_type, customer_gender, membership_status,
        payment_method, order_source, category, sales_region))
)
SELECT *, 'both' AS presence FROM (FROM train INTERSECT FROM test)
UNION ALL SELECT *, 'train_only' FROM (FROM train EXCEPT FROM test)
UNION ALL SELECT *, 'test_only' FROM (FROM test EXCEPT FROM train)
