WITH extremes AS (
    SELECT trait, min(value) AS lo, max(value) AS hi FROM user_answers GROUP BY trait
), binned AS (
    SELECT trait, id, if(hi > lo, least(floor(50 * (value - lo) / (hi - lo)), 49), 0)::INT AS bin
    FROM user_answers JOIN extremes USING (trait)
)
SELECT trait, bin, lo + bin * (hi - lo) / 50 AS bin_from, lo + (bin + 1) * (hi - lo) / 50 AS bin_to,
    count(id) AS n
FROM (SELECT *, unnest(range(if(hi > lo, 50, 1)))::INT AS bin FROM extremes) LEFT JOIN binned USING (trait, bin)
GROUP BY ALL
