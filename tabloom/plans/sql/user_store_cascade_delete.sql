WITH user_rows AS (
    SELECT id, personality_type, created_at, [
        social_energy, alone_time_preference, talkativeness, deep_reflection, group_comfort, party_liking,
        listening_skill, empathy, creativity, organization, leadership, risk_taking, public_speaking_comfort,
        curiosity, routine_preference, excitement_seeking, friendliness, emotional_stability, planning,
        spontaneity
    ] AS traits
    FROM user_info
), child_rows AS (
    SELECT user_id AS id, created_at, [
        adventurousness, reading_habit, sports_interest, online_social_usage, travel_desire, gadget_usage,
        work_style_collaborative, decision_speed, stress_handling
    ] AS traits
    FROM additional_user_info
), users AS (
    SELECT *, CASE
        WHEN len([x FOR x IN traits IF NOT isnan(x)]) < 20 OR length(personality_type) > 50 THEN 'refused'
        WHEN created_at < TIMESTAMP '2024-04-01 00:00:00' THEN 'deleted'
        ELSE 'kept'
    END AS status
    FROM user_rows
), children AS (
    SELECT child.*, len([x FOR x IN child.traits IF NOT isnan(x)]) < 9 AS has_gap, users.status AS of_user
    FROM child_rows child LEFT JOIN users USING (id)
), fates AS (
    SELECT 'user_info' AS table_name, id, status, NULL AS retry_status, personality_type, traits, created_at FROM users
    UNION ALL
    SELECT 'additional_user_info', id,
        CASE WHEN has_gap THEN 'refused' WHEN of_user = 'kept' THEN 'kept' WHEN of_user = 'deleted' THEN 'cascaded'
            ELSE 'refused' END,
        CASE WHEN has_gap THEN 'not_null' WHEN of_user = 'kept' THEN 'duplicate_key' ELSE 'no_parent' END,
        NULL, traits, created_at
    FROM children
)
SELECT table_name, id, status, retry_status,
    CASE WHEN status = 'kept' THEN personality_type END AS personality_type,
    CASE WHEN status = 'kept' THEN traits END AS traits,
    CASE WHEN status = 'kept' THEN created_at END AS created_at
FROM fates
