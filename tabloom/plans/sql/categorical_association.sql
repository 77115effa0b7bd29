WITH binned AS (
    SELECT trait, personality_type AS type, least(floor(10 * (value - lo) / (hi - lo)), 9) AS bin
    FROM user_answers
    JOIN (SELECT trait, min(value) AS lo, max(value) AS hi FROM user_answers GROUP BY trait) USING (trait)
), cells AS (
    SELECT trait, bin, type, n, coalesce(found, 0) AS observed, bin_total * type_total / n AS expected
    FROM (SELECT trait, count(*) AS n FROM binned GROUP BY ALL)
    JOIN (SELECT trait, bin, count(*) AS bin_total FROM binned GROUP BY ALL) USING (trait)
    JOIN (SELECT trait, type, count(*) AS type_total FROM binned GROUP BY ALL) USING (trait)
    LEFT JOIN (SELECT trait, bin, type, count(*) AS found FROM binned GROUP BY ALL) USING (trait, bin, type)
), sums AS (
    SELECT trait, n, sum((observed - expected) ^ 2 / expected) AS chi,
        nullif(least(count(DISTINCT bin), count(DISTINCT type)) - 1, 0) AS freedom
    FROM cells GROUP BY ALL
)
SELECT trait, n, if(freedom > 0, chi, NULL) AS chi_square, sqrt(chi / (n * freedom)) AS cramers_v FROM sums
