WITH classes AS (
    SELECT personality_type, (row_number() OVER (ORDER BY personality_type) - 1)::INT AS class_id,
        count(*) AS m, count(*) OVER () AS k, sum(count(*)) OVER () AS n
    FROM user_info GROUP BY personality_type
)
SELECT id, personality_type AS label, class_id,
    list_transform(range(k), lambda c: (c = class_id)::INT) AS indicators, n / (k * m) AS weight
FROM user_info JOIN classes USING (personality_type)
