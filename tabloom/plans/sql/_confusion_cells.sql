-- All hundred cells of each run's confusion matrix.
SELECT title, run_no, label, prediction, count(example_id) AS n
FROM (
    SELECT *, unnest(range(10))::INT AS prediction
    FROM (SELECT title, run_no, unnest(range(10))::INT AS label FROM usable_scores GROUP BY title, run_no)
)
LEFT JOIN usable_scores USING (title, run_no, label, prediction)
GROUP BY ALL
