-- The text cells of the taxi trips, each with the position and name of its indicator.
SELECT row_id, dense_rank() OVER (ORDER BY column_no, value NULLS LAST) - 1 AS position,
    column_name || '_' || coalesce(value, 'nan') AS name
FROM (
    SELECT row_id, unnest(range(4)) AS column_no,
        unnest(['time_of_day', 'day_of_week', 'traffic_conditions', 'weather']) AS column_name,
        unnest([time_of_day, day_of_week, traffic_conditions, weather]) AS value
    FROM taxi_trips
)
