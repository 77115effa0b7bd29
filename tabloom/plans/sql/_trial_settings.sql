-- One row per parameter that a scored trial sets, as a number (if it is one) and as text.
WITH scored AS (
    SELECT study_id, trial_id, score, unnest(params) FROM tuning_trials
    WHERE trial_state = 'COMPLETE' AND isfinite(score)
)
SELECT study_id, trial_id, score, param, v AS number, v::VARCHAR::DECIMAL(38, 6)::VARCHAR AS text
FROM scored UNPIVOT (v FOR param IN (c, learning_rate)) WHERE isfinite(v)
UNION ALL
SELECT study_id, trial_id, score, param, v, v::VARCHAR
FROM scored UNPIVOT (v FOR param IN (
    max_depth, max_iter, min_samples_leaf, n_estimators, n_neighbors, num_leaves))
UNION ALL
SELECT study_id, trial_id, score, param, NULL, v
FROM scored UNPIVOT (v FOR param IN (criterion, metric, solver, weights))
