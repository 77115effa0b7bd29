SELECT column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS place
FROM sales_texts GROUP BY column_name, value
