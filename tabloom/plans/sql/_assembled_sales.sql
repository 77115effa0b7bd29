-- The train and then the test till records, with the submission's values attached by position.
WITH stacked AS (
    SELECT 'train' AS source_file, * FROM retail_train
    UNION ALL BY NAME
    SELECT 'test' AS source_file, t.* EXCLUDE (k), s.predicted_sales AS total_sales
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS k FROM retail_test) t
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY row_id) AS k FROM retail_submission) s USING (k)
)
SELECT row_number() OVER (ORDER BY source_file DESC, row_id) AS row_no, * EXCLUDE (row_id) REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(discount_rate), NULL, discount_rate) AS discount_rate,
    if(isnan(store_rating), NULL, store_rating) AS store_rating,
    if(isnan(total_sales), NULL, total_sales) AS total_sales)
FROM stacked
