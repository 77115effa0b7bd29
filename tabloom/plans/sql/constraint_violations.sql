WITH tests AS (
    SELECT 'not_null' AS rule, column_name, row_id, broken
    FROM (
        UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM clean_sales)
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE broken
    )
    UNION ALL
    SELECT 'max_length', column_name, row_id, length(value) > 50
    FROM retail_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        branch, product_name, portion_size, topping_type, customer_gender, membership_status,
        payment_method, order_source, category, sales_region))
    UNION ALL
    SELECT 'unique', 'transaction_id', row_id, count(transaction_id) OVER (PARTITION BY transaction_id) > 1
    FROM retail_train
)
SELECT rule, column_name, count(*) FILTER (broken) AS n_violations, min(row_id) FILTER (broken) AS first_row_id
FROM tests GROUP BY ALL
