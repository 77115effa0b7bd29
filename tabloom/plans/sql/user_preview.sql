SELECT (row_number() OVER (ORDER BY id))::INT AS place, id, personality_type, deep_reflection, created_at
FROM user_info ORDER BY id LIMIT 10
