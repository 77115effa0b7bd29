SELECT name AS column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM diabetes_exams) ON COLUMNS(*))
WHERE isfinite(value)
GROUP BY name
