-- Each record line with its status and parsed values.
SELECT line_no, fields[1] AS personality_type,
    list_transform(fields[2:], lambda f: if(
        regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
        try_cast(f AS DOUBLE), NULL)) AS traits,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN list_has_any(fields, ['', 'NA', 'N/A', 'NaN', 'null']) THEN 'missing'
        WHEN length(fields[1]) > 50 THEN 'too_long'
        WHEN len(list_filter(traits, lambda t: isfinite(t))) < 29 THEN 'not_number'
        ELSE 'loaded'
    END AS status
FROM line_fields
