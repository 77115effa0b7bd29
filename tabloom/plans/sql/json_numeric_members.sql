SELECT trial_id, name, try_cast(content AS DOUBLE) AS number
FROM trial_attributes WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
