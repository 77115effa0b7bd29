-- Each usable logged example once, with its prediction.
SELECT DISTINCT *, (list_position(probability, list_max(probability)) - 1)::INT AS prediction
FROM class_scores
WHERE label BETWEEN 0 AND 9 AND len(probability) = 10
    AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 10
