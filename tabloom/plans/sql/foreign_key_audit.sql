SELECT id, 'missing_child' AS problem FROM user_info WHERE id NOT IN (SELECT user_id FROM additional_user_info)
UNION ALL
SELECT user_id, 'orphan_child' FROM additional_user_info WHERE user_id NOT IN (SELECT id FROM user_info)
