SELECT x.study_id, x.param AS param_x, y.param AS param_y, x.text AS value_x, y.text AS value_y,
    count(*) AS n_trials, max(x.score) AS best_score
FROM trial_settings x JOIN trial_settings y ON x.trial_id = y.trial_id AND x.param < y.param
GROUP BY ALL
