SELECT personality_type, if(curiosity <= 5, '0-5', '5-10') AS band, count(*) AS n_users
FROM user_info GROUP BY ALL
