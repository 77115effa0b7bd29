SELECT p_partkey, number IS NOT NULL AS is_valid, number,
    if(number IS NULL, NULL, list_transform(range(1, 11), lambda k: number * k)) AS multiples,
    list_transform(multiples, lambda m: m * m) AS squares,
    list_filter(multiples, lambda m: m % 6 = 0) AS divisible_by_six
FROM (SELECT *, try_cast(regexp_extract(p_brand, '(^|#) *([+-]?[0-9]{1,8}) *$', 2) AS BIGINT) AS number FROM part)
