-- The last top-level member of each name in every trial's valid JSON object.
SELECT trial_id, member.key AS name, member.type AS kind, member.value ->> '$' AS content
FROM (SELECT trial_id, if(json_valid(attrs), attrs, '[]') AS document FROM tuning_trials),
    json_each(document) AS member
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY trial_id, member.key ORDER BY member.id DESC) = 1
