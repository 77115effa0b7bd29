WITH types AS (
    UNPIVOT (SELECT lower(replace(typeof(min(COLUMNS(* EXCLUDE (row_id)))), 'VARCHAR', 'string')) FROM retail_train)
    ON COLUMNS(*) INTO NAME column_name VALUE data_type
), cells AS (
    SELECT *, data_type IN ('bigint', 'double') AS is_numeric,
        if(is_numeric AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x,
        if(data_type = 'string', length(value), NULL)::INT AS size
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM clean_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN types USING (column_name)
)
SELECT column_name, data_type, count(*) - count(value) AS n_missing, count(value) AS n_present,
    count(DISTINCT if(x = 0, '0', value)) AS n_distinct,
    if(is_numeric, count(*) FILTER (x = 0), NULL) AS n_zero,
    if(is_numeric, count(*) FILTER (x < 0), NULL) AS n_negative,
    avg(x) AS mean, var_samp(x) AS variance, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    skewness(x - centre) AS skewness, kurtosis(x - centre) AS kurtosis,
    min(size) AS min_length, avg(size) AS mean_length, max(size) AS max_length
FROM (SELECT *, avg(x) OVER (PARTITION BY column_name) AS centre FROM cells)
GROUP BY column_name, data_type, is_numeric
