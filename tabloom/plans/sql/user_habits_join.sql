SELECT id, personality_type, social_energy, gadget_usage, online_social_usage
FROM user_info JOIN additional_user_info ON id = user_id
