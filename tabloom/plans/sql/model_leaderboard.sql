WITH side_by_side AS (
    SELECT metric, algorithm, list_place,
        max(score) FILTER (NOT tuned) AS default_score, max(score) FILTER (tuned) AS tuned_score,
        if(round(max(default_score) OVER (PARTITION BY metric), 9)
            > round(max(tuned_score) OVER (PARTITION BY metric), 9), 'default', 'tuned') AS ranked_by
    FROM compared_models UNPIVOT INCLUDE NULLS (score FOR metric IN (pr_auc, roc_auc))
    GROUP BY metric, algorithm, list_place
)
SELECT * EXCLUDE (list_place), row_number() OVER (
    PARTITION BY metric
    ORDER BY round(if(ranked_by = 'default', default_score, tuned_score), 9) NULLS FIRST, list_place)::INT AS place
FROM side_by_side
