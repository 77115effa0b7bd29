WITH winner AS (
    SELECT * FROM compared_models WHERE run_no IS NOT NULL
    ORDER BY round(pr_auc, 9) DESC NULLS LAST, tuned DESC, list_place LIMIT 1
)
SELECT class_id, title, pr_auc, roc_auc, sum(hits) OVER () / sum(support) OVER () AS accuracy,
    "precision", recall, f1, support, confusion_row
FROM class_measures JOIN winner USING (title, run_no)
