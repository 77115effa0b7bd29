WITH closest AS (
    SELECT trait, other_trait AS closest_trait, rho AS closest_correlation FROM trait_correlations
    QUALIFY row_number() OVER (PARTITION BY trait ORDER BY round(abs(rho), 9) DESC, other_trait) = 1
)
SELECT trait, count(*) AS n, count(DISTINCT value) AS n_distinct, count(*) FILTER (value = 0) AS n_zero,
    count(*) FILTER (value = top) AS n_at_max, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, closest_trait, closest_correlation
FROM (SELECT *, max(value) OVER (PARTITION BY trait) AS top FROM respondent_answers)
LEFT JOIN closest USING (trait)
GROUP BY ALL
