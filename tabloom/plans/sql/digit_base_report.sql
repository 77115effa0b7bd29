SELECT (SELECT count(*) FROM digit_images) AS n_rows, 785 AS n_columns, sum(missing)::BIGINT AS missing_cells,
    (SELECT count(*) - count(DISTINCT (pixels, label)) FROM digit_images) AS duplicates,
    min(low) AS min_value, max(high) AS max_value, (count(*) FILTER (high = 0))::INT AS zero_columns,
    coalesce(list(pixel ORDER BY pixel) FILTER (high = 0), []) AS zero_pixels, 'smallint(785)' AS types
FROM (
    SELECT pixel, min(value) AS low, max(value) AS high, count(*) - count(value) AS missing
    FROM pixel_values GROUP BY pixel
)
