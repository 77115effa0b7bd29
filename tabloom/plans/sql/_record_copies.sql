-- Each distinct till record with the extent of its copies.
SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS members
FROM clean_sales GROUP BY ALL
