SELECT title, run_no, class_id, positives, pr_auc AS average_precision,
    avg(pr_auc) OVER (PARTITION BY title, run_no) AS macro_average_precision
FROM class_areas
