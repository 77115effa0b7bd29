WITH cells AS (
    UNPIVOT (
        SELECT row_id, COLUMNS(* EXCLUDE (row_id, time_of_day, day_of_week, traffic_conditions, weather))::DOUBLE
        FROM taxi_trips
    ) ON COLUMNS(* EXCLUDE (row_id))
), points AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY x)
            + (count(*) OVER (PARTITION BY a.name, b.name, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY y)
            + (count(*) OVER (PARTITION BY a.name, b.name, y) - 1) / 2 AS rank_y
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name
    WHERE isfinite(a.value) AND isfinite(b.value)
)
SELECT column_a, column_b, count(*) AS n, nullif(corr(x, y), 'NaN') AS pearson,
    nullif(corr(rank_x, rank_y), 'NaN') AS spearman
FROM points GROUP BY ALL
