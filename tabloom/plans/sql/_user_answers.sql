-- The finite trait cells of the user table.
SELECT *
FROM (UNPIVOT user_info ON COLUMNS(* EXCLUDE (id, personality_type, created_at)) INTO NAME trait VALUE value)
WHERE isfinite(value)
