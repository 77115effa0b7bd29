-- Both variants of the six algorithms with the areas of their latest runs.
WITH listed (list_place, algorithm) AS (
    VALUES (1, 'logistic_regression'), (2, 'random_forest'), (3, 'decision_tree'), (4, 'extra_trees'),
        (5, 'extreme_gradient_boosting'), (6, 'light_gradient_boosting_machine')
)
SELECT list_place, algorithm, tuned, title, run_no, avg(pr_auc) AS pr_auc, avg(roc_auc) AS roc_auc
FROM (
    SELECT *, unnest([false, true]) AS tuned, unnest([algorithm, algorithm || '_tuned']) AS title FROM listed
)
LEFT JOIN (SELECT title, max(run_no) AS run_no FROM usable_scores GROUP BY title) USING (title)
LEFT JOIN class_areas USING (title, run_no)
GROUP BY ALL
