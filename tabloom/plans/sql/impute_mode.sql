WITH texts AS (
    SELECT column_name, value FROM sales_texts GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
), numbers AS (
    SELECT column_name, value FROM sales_measures GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT row_id,
    coalesce(branch, (SELECT value FROM texts WHERE column_name = 'branch'))
        AS branch,
    coalesce(product_name, (SELECT value FROM texts WHERE column_name = 'product_name'))
        AS product_name,
    coalesce(portion_size, (SELECT value FROM texts WHERE column_name = 'portion_size'))
        AS portion_size,
    coalesce(topping_type, (SELECT value FROM texts WHERE column_name = 'topping_type'))
        AS topping_type,
    coalesce(customer_gender, (SELECT value FROM texts WHERE column_name = 'customer_gender'))
        AS customer_gender,
    coalesce(membership_status, (SELECT value FROM texts WHERE column_name = 'membership_status'))
        AS membership_status,
    coalesce(payment_method, (SELECT value FROM texts WHERE column_name = 'payment_method'))
        AS payment_method,
    coalesce(order_source, (SELECT value FROM texts WHERE column_name = 'order_source'))
        AS order_source,
    coalesce(category, (SELECT value FROM texts WHERE column_name = 'category'))
        AS category,
    coalesce(sales_region, (SELECT value FROM texts WHERE column_name = 'sales_region'))
        AS sales_region,
    if(isfinite(customer_age), customer_age, (SELECT value::BIGINT FROM numbers WHERE column_name = 'customer_age'))
        AS customer_age,
    if(isfinite(quantity), quantity, (SELECT value::BIGINT FROM numbers WHERE column_name = 'quantity'))
        AS quantity,
    if(isfinite(unit_price), unit_price, (SELECT value FROM numbers WHERE column_name = 'unit_price'))
        AS unit_price,
    if(isfinite(discount_rate), discount_rate, (SELECT value FROM numbers WHERE column_name = 'discount_rate'))
        AS discount_rate,
    if(isfinite(store_rating), store_rating, (SELECT value FROM numbers WHERE column_name = 'store_rating'))
        AS store_rating,
    if(isfinite(total_sales), total_sales, (SELECT value FROM numbers WHERE column_name = 'total_sales'))
        AS total_sales
FROM retail_train
