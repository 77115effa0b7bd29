-- The till records with null for NaN.
SELECT * REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(discount_rate), NULL, discount_rate) AS discount_rate,
    if(isnan(store_rating), NULL, store_rating) AS store_rating,
    if(isnan(total_sales), NULL, total_sales) AS total_sales)
FROM retail_train
