SELECT title, run_no, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
    avg(-ln(least(greatest(probability[label + 1], pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM usable_scores GROUP BY ALL
