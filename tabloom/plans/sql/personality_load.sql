SELECT line_no, status,
    row_number() OVER (ORDER BY line_no)
        + greatest((SELECT max(id) FROM user_info), (SELECT max(user_id) FROM additional_user_info)) AS id,
    personality_type, traits
FROM validated_lines WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_no, status FROM validated_lines WHERE status <> 'loaded'
