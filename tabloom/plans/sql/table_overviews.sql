WITH records AS (
    SELECT 'user_info' AS table_name, 'double(20), string(1), timestamp(1)' AS types,
        [UNPACK(COLUMNS(* EXCLUDE (id))::VARCHAR)] AS cells
    FROM user_info
    UNION ALL
    SELECT 'additional_user_info', 'double(9), timestamp(1)', [UNPACK(COLUMNS(* EXCLUDE (user_id))::VARCHAR)]
    FROM additional_user_info
    UNION ALL
    SELECT 'taxi_trips', 'bigint(1), double(6), string(4)', [UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)]
    FROM taxi_trips
)
SELECT table_name, count(*) AS n_rows, len(record)::INT AS n_columns,
    sum(len(record) - list_count(record))::BIGINT AS missing_cells,
    count(*) - count(DISTINCT record) AS duplicates, types
FROM (
    SELECT *, list_transform(cells, lambda cell: if(cell = '-0.0', '0.0', nullif(cell, 'nan'))) AS record
    FROM records
)
GROUP BY ALL
