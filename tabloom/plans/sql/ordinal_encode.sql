SELECT row_id,
    if(branch IS NULL, NULL, dense_rank() OVER (ORDER BY branch) - 1) AS branch,
    if(product_name IS NULL, NULL, dense_rank() OVER (ORDER BY product_name) - 1) AS product_name,
    if(portion_size IS NULL, NULL, dense_rank() OVER (ORDER BY portion_size) - 1) AS portion_size,
    if(topping_type IS NULL, NULL, dense_rank() OVER (ORDER BY topping_type) - 1) AS topping_type,
    if(customer_gender IS NULL, NULL, dense_rank() OVER (ORDER BY customer_gender) - 1) AS customer_gender,
    if(membership_status IS NULL, NULL, dense_rank() OVER (ORDER BY membership_status) - 1) AS membership_status,
    if(payment_method IS NULL, NULL, dense_rank() OVER (ORDER BY payment_method) - 1) AS payment_method,
    if(order_source IS NULL, NULL, dense_rank() OVER (ORDER BY order_source) - 1) AS order_source,
    if(category IS NULL, NULL, dense_rank() OVER (ORDER BY category) - 1) AS category,
    if(sales_region IS NULL, NULL, dense_rank() OVER (ORDER BY sales_region) - 1) AS sales_region
FROM retail_train
