WITH retail AS (
    SELECT row_no AS row_id, * EXCLUDE (row_no, source_file) FROM assembled_sales
), cells AS (
    SELECT 'retail' AS dataset, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM retail)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'diabetes_exams' AS dataset, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM diabetes_exams)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'taxi_trips' AS dataset, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM taxi_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'housing_tracts' AS dataset, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM housing_tracts)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), typed AS (
    SELECT dataset, row_id, column_name,
        column_name NOT IN (
            'date_time', 'branch', 'product_name', 'portion_size', 'topping_type', 'customer_gender',
            'membership_status', 'payment_method', 'order_source', 'category', 'sales_region',
            'time_of_day', 'day_of_week', 'traffic_conditions', 'weather') AS is_numeric,
        if(is_numeric, nullif(try_cast(text AS DOUBLE), 'NaN'), NULL) AS number,
        CASE WHEN number = 0 THEN '0' WHEN number IS NOT NULL OR NOT is_numeric THEN text END AS value
    FROM cells
), records AS (
    SELECT dataset, count(*) OVER (PARTITION BY dataset, list(value ORDER BY column_name)) AS copies
    FROM typed GROUP BY dataset, row_id
), fences AS (
    SELECT dataset, column_name, quantile_cont(number, [0.25, 0.75]) FILTER (isfinite(number)) AS q,
        round(q[1] - 1.5 * (q[2] - q[1]), 9) AS low, round(q[2] + 1.5 * (q[2] - q[1]), 9) AS high
    FROM typed WHERE is_numeric GROUP BY dataset, column_name
)
SELECT dataset, 'total' AS section, '*' AS column_name, count(*) AS n, NULL::VARCHAR AS example
FROM records GROUP BY dataset
UNION ALL
SELECT dataset, 'duplicates', '*', count(*) FILTER (copies > 1), NULL FROM records GROUP BY dataset
UNION ALL
SELECT dataset, 'missing', column_name, count(*), NULL FROM typed WHERE value IS NULL GROUP BY ALL
UNION ALL
SELECT dataset, 'non_numeric', column_name, NULL,
    first(if(column_name = 'date_time', value[:19], value) ORDER BY row_id)
FROM typed WHERE NOT is_numeric GROUP BY ALL
UNION ALL
SELECT dataset, 'anomalies', column_name, count(*) FILTER (isfinite(number) AND number NOT BETWEEN low AND high), NULL
FROM typed JOIN fences USING (dataset, column_name) GROUP BY ALL
