SELECT row_id,
    row_number() OVER (ORDER BY date_time NULLS LAST, row_id) AS time_no,
    row_number() OVER (ORDER BY total_sales DESC NULLS LAST, row_id) AS sales_no
FROM clean_sales
