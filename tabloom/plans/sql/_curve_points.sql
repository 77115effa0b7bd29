-- True and false positives at each distinct score of each class of each run.
SELECT title, run_no, class_id, threshold,
    (sum(count(*) FILTER (label = class_id)) OVER downwards)::BIGINT AS tp,
    (sum(count(*) FILTER (label <> class_id)) OVER downwards)::BIGINT AS fp,
    (sum(count(*) FILTER (label = class_id)) OVER whole)::BIGINT AS positives,
    (sum(count(*) FILTER (label <> class_id)) OVER whole)::BIGINT AS negatives
FROM (SELECT *, unnest(range(10))::INT AS class_id, unnest(probability) AS threshold FROM usable_scores)
GROUP BY title, run_no, class_id, threshold
WINDOW whole AS (PARTITION BY title, run_no, class_id),
    downwards AS (PARTITION BY title, run_no, class_id ORDER BY threshold DESC)
