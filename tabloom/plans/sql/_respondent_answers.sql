-- The 29 trait cells of each user who has a child row and only finite traits.
SELECT *
FROM (
    UNPIVOT (
        SELECT u.* EXCLUDE (personality_type, created_at), a.* EXCLUDE (user_id, created_at)
        FROM user_info u JOIN additional_user_info a ON u.id = a.user_id
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME trait VALUE value
)
QUALIFY bool_and(isfinite(value)) OVER (PARTITION BY id)
