WITH fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM sales_measures GROUP BY column_name
)
SELECT row_id, column_name, value, if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM sales_measures JOIN fences USING (column_name)
WHERE value NOT BETWEEN low AND high
