SELECT DISTINCT example_id, title, run_no, coalesce(len(finite), 0)::INT AS n,
    coalesce(list_avg(finite), 0) AS mean_or_zero, list_min(finite) AS min_value, list_max(finite) AS max_value,
    if(isfinite(probability[-2]), probability[-2], NULL) AS second_last
FROM (SELECT *, list_filter(probability, lambda p: isfinite(p)) AS finite FROM class_scores)
