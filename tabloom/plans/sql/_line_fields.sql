-- Each record line with its unquoted fields, which are null unless there are 30 well-quoted ones.
SELECT line_no,
    CASE WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){30}') THEN list_transform(
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
    END AS fields
FROM personality_csv
WHERE csv_line <> '' AND NOT starts_with(csv_line, 'personality_type,')
