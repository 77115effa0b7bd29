SELECT row_number() OVER (ORDER BY first_row_id) - 1 AS row_no, first_row_id AS row_id,
    * EXCLUDE (first_row_id, last_row_id, members)
FROM record_copies
