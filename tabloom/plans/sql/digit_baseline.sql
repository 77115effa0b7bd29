WITH sizes AS (
    SELECT label::INT AS label, count(*) AS m, (sum(count(*)) OVER ())::BIGINT AS n, (n + 4) // 5 AS t
    FROM digit_images GROUP BY label
), quotas AS (
    SELECT label, n, t,
        t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, label) <= t - sum(t * m // n) OVER ())::INT
            AS test_rows,
        m - test_rows AS train_rows
    FROM sizes
), guessed AS (
    SELECT *, row_number() OVER (ORDER BY train_rows DESC, label) = 1 AS is_predicted FROM quotas
)
SELECT label, train_rows, test_rows, train_rows / (n - t) AS prior, is_predicted,
    if(is_predicted, test_rows / t, 0) AS "precision", (is_predicted AND test_rows > 0)::DOUBLE AS recall,
    if(is_predicted, 2 * test_rows / (t + test_rows), 0) AS f1, max("precision") OVER () AS accuracy,
    avg(test_rows / t) FILTER (test_rows BETWEEN 1 AND t - 1) OVER () AS pr_auc,
    avg(0.5) FILTER (test_rows BETWEEN 1 AND t - 1) OVER () AS roc_auc
FROM guessed
