WITH marked AS (
    SELECT *, trial_state = 'COMPLETE' AND isfinite(score) AS is_scored FROM tuning_trials
), best AS (
    SELECT * FROM marked WHERE is_scored
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial_id) = 1
)
SELECT study_id, n_trials, n_scored, trial_id AS best_trial_id, score AS best_score, algorithm, unnest(params)
FROM (SELECT study_id, count(*) AS n_trials, count(*) FILTER (is_scored) AS n_scored FROM marked GROUP BY ALL)
LEFT JOIN best USING (study_id)
