WITH gaps AS (
    SELECT first_row_id, count(*) FILTER (value) AS missing
    FROM (
        UNPIVOT (SELECT first_row_id, COLUMNS(* EXCLUDE (first_row_id)) IS NULL FROM record_copies)
        ON COLUMNS(* EXCLUDE (first_row_id))
    )
    GROUP BY first_row_id
)
SELECT date_time::DATE AS sale_date, branch, sum(members)::BIGINT AS n_rows,
    sum(members * missing)::BIGINT AS missing_cells,
    sum(if(missing > 0, members, 0))::BIGINT AS incomplete_rows, sum(members - 1)::BIGINT AS surplus_rows
FROM record_copies JOIN gaps USING (first_row_id)
GROUP BY ALL
