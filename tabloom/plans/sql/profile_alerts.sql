SELECT 'high_correlation' AS alert, trait, other_trait, rho AS measure
FROM trait_correlations WHERE trait < other_trait AND abs(rho) > 0.7
UNION ALL
SELECT 'uncorrelated', trait, '', max(abs(rho)) FROM trait_correlations GROUP BY trait HAVING max(abs(rho)) < 0.1
UNION ALL
SELECT 'spike_at_max', trait, '', counts[1] / list_sum(counts)
FROM (
    SELECT trait, list(n ORDER BY value DESC) AS counts
    FROM (SELECT trait, value, count(*) AS n FROM respondent_answers GROUP BY ALL) GROUP BY trait
)
WHERE counts[1] > list_max(counts[2:])
