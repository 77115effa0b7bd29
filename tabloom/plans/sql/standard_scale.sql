WITH finite AS (
    SELECT row_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id))) THEN COLUMNS(* EXCLUDE (row_id))::DOUBLE END
    FROM housing_tracts
)
SELECT row_id, (COLUMNS(* EXCLUDE (row_id)) - avg(COLUMNS(* EXCLUDE (row_id))) OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id))) OVER (), 0), 1)
FROM finite
