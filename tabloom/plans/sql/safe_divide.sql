WITH parsed AS (
    SELECT line_no, list_transform(string_split(csv_line, ',')[2:3], lambda piece: if(
        regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(piece AS DOUBLE)),
        try_cast(piece AS DOUBLE), NULL)) AS numbers
    FROM personality_csv
)
SELECT line_no,
    CASE WHEN list_count(numbers) < 2 THEN 'bad_input' WHEN numbers[2] = 0 THEN 'division_by_zero' ELSE 'ok'
    END AS status,
    if(status = 'ok', numbers[1] / numbers[2], NULL) AS quotient
FROM parsed
