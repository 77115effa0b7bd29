SELECT title, run_no, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
    list(confusion_row ORDER BY class_id) AS confusion
FROM class_measures GROUP BY title, run_no
QUALIFY run_no = max(run_no) OVER (PARTITION BY title)
