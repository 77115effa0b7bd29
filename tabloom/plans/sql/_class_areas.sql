-- The three areas of each class that has positives and negatives.
SELECT title, run_no, class_id, positives, negatives,
    sum((fp - last_fp) * (tp + last_tp) / 2) / positives / negatives AS roc_auc,
    sum((tp - last_tp) * tp / (tp + fp)) / positives AS pr_auc,
    sum((tp - last_tp) * (tp / (tp + fp) + last_precision) / 2) / positives AS trapezoid
FROM (
    SELECT *, lag(tp, 1, 0) OVER downwards AS last_tp, lag(fp, 1, 0) OVER downwards AS last_fp,
        lag(tp / (tp + fp), 1, 1) OVER downwards AS last_precision
    FROM curve_points
    WINDOW downwards AS (PARTITION BY title, run_no, class_id ORDER BY threshold DESC)
)
WHERE positives > 0 AND negatives > 0
GROUP BY title, run_no, class_id, positives, negatives
