SELECT * REPLACE (
    nullif(branch, '') AS branch,
    nullif(product_name, '') AS product_name,
    nullif(portion_size, '') AS portion_size,
    nullif(topping_type, '') AS topping_type,
    nullif(customer_gender, '') AS customer_gender,
    nullif(membership_status, '') AS membership_status,
    nullif(payment_method, '') AS payment_method,
    nullif(order_source, '') AS order_source,
    nullif(category, '') AS category,
    nullif(sales_region, '') AS sales_region)
FROM clean_sales
