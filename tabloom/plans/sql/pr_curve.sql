SELECT title, run_no, class_id, threshold, tp, fp, tp / (tp + fp) AS "precision", tp / positives AS recall
FROM curve_points WHERE positives > 0
