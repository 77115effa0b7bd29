SELECT title, run_no, class_id, positives, negatives, roc_auc AS auc,
    avg(roc_auc) OVER (PARTITION BY title, run_no) AS macro_auc
FROM class_areas
