WITH kinds AS (
    SELECT column_no, CASE
        WHEN f IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
        WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') AND try_cast(f AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(f AS DOUBLE)) THEN 'decimal'
        ELSE 'other'
    END AS kind
    FROM (SELECT unnest(range(1, 31))::INT AS column_no, unnest(fields) AS f FROM line_fields WHERE fields NOTNULL)
), counts AS (
    SELECT column_no, count(*) FILTER (kind = 'missing') AS n_missing,
        count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
        count(*) FILTER (kind = 'other') AS n_other
    FROM kinds GROUP BY column_no
), header AS (
    SELECT arg_min(csv_line, line_no) FROM personality_csv
    WHERE starts_with(csv_line, 'personality_type,') AND len(string_split(csv_line, ',')) = 30
)
SELECT column_no, string_split((FROM header), ',')[column_no] AS column_name,
    CASE WHEN n_other > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double'
    END AS inferred_type,
    n_missing, n_integer, n_decimal, n_other
FROM counts
