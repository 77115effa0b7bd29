WITH bounded AS (
    SELECT *, min(number) OVER same AS lo, max(number) OVER same AS hi, avg(score) OVER same AS overall,
        CASE WHEN number IS NULL THEN text WHEN lo = hi THEN '0'
            ELSE least(floor(5 * (number - lo) / (hi - lo)), 4)::VARCHAR END AS grouping_value
    FROM trial_settings WINDOW same AS (PARTITION BY study_id, param)
), shares AS (
    SELECT study_id, param, count(*) AS n, count(DISTINCT grouping_value)::INT AS n_groups,
        if(min(score) < max(score), sum((own - overall) ^ 2) / sum((score - overall) ^ 2), NULL) AS share
    FROM (SELECT *, avg(score) OVER (PARTITION BY study_id, param, grouping_value) AS own FROM bounded)
    GROUP BY study_id, param
)
SELECT * EXCLUDE (share), if(share < 1e-9, 0, share) AS importance FROM shares
