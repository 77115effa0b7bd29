WITH fences AS (
    SELECT trait, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM user_answers
    WHERE trait IN ('social_energy', 'alone_time_preference', 'talkativeness', 'deep_reflection',
        'party_liking', 'risk_taking', 'creativity', 'emotional_stability')
    GROUP BY trait
)
SELECT trait, count(*) AS n, q1, median, q3,
    min(value) FILTER (value >= low) AS whisker_low, max(value) FILTER (value <= high) AS whisker_high,
    count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM user_answers JOIN fences USING (trait) GROUP BY ALL
