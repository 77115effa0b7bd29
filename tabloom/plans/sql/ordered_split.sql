SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
    row_no >= floor(count(*) OVER () * (1 - 0.3::DOUBLE)) AS is_test
FROM retail_train
