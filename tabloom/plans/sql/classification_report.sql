WITH occurring AS (SELECT * FROM class_measures WHERE support + predicted > 0)
SELECT title, run_no, class_id::VARCHAR AS entry, "precision", recall, f1, support FROM occurring
UNION ALL
SELECT title, run_no, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM occurring GROUP BY ALL
UNION ALL
SELECT title, run_no, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM occurring GROUP BY title, run_no
UNION ALL
SELECT title, run_no, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM occurring GROUP BY title, run_no
