SELECT trial_id, if(json_type(if(json_valid(attrs), attrs, '[]')) = 'OBJECT', coalesce(found, []), NULL) AS names
FROM tuning_trials
LEFT JOIN (
    SELECT trial_id, list(name ORDER BY name) AS found
    FROM trial_attributes WHERE kind = 'VARCHAR' AND contains(content, 'к') GROUP BY trial_id
) USING (trial_id)
