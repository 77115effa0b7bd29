-- Precision, recall, F1, support and the confusion row of each class of each run.
SELECT title, run_no, label AS class_id, sum(n)::BIGINT AS support,
    list(n ORDER BY prediction) AS confusion_row,
    sum(n) FILTER (label = prediction) AS hits, sum(column_total) FILTER (label = prediction) AS predicted,
    if(predicted > 0, hits / predicted, 0) AS "precision", if(support > 0, hits / support, 0) AS recall,
    if(hits > 0, 2 * "precision" * recall / ("precision" + recall), 0) AS f1
FROM (SELECT *, sum(n) OVER (PARTITION BY title, run_no, prediction) AS column_total FROM confusion_cells)
GROUP BY title, run_no, label
