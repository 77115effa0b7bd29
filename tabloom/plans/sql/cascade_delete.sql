WITH deleted AS (SELECT id FROM user_info WHERE created_at < TIMESTAMP '2024-04-01')
SELECT 'user_info' AS table_name, id, created_at FROM user_info WHERE id NOT IN (FROM deleted)
UNION ALL
SELECT 'additional_user_info', user_id, created_at FROM additional_user_info WHERE user_id NOT IN (FROM deleted)
