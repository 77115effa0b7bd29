-- Spearman's correlation of every ordered pair of traits that vary.
WITH ranked AS (
    SELECT id, trait,
        rank() OVER (PARTITION BY trait ORDER BY value) + (count(*) OVER (PARTITION BY trait, value) - 1) / 2 AS r
    FROM respondent_answers
    QUALIFY min(value) OVER (PARTITION BY trait) < max(value) OVER (PARTITION BY trait)
)
SELECT a.trait, b.trait AS other_trait, corr(a.r, b.r) AS rho
FROM ranked a JOIN ranked b ON a.id = b.id AND a.trait <> b.trait
GROUP BY ALL
