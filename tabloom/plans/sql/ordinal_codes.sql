SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM sales_texts GROUP BY column_name, value
