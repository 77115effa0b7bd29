SELECT row_id, list_transform(range(width), lambda p: list_contains(positions, p)::INT) AS indicators, active
FROM (
    SELECT row_id, list(position) AS positions, list(name ORDER BY position) AS active,
        max(max(position)) OVER () + 1 AS width
    FROM trip_categories GROUP BY row_id
)
