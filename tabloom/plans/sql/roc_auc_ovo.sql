-- The rank-sum form of the area, among the examples of each ordered pair of classes.
WITH ranked AS (
    SELECT title, run_no, own, rival, label, probability[own + 1] AS score,
        rank() OVER (PARTITION BY title, run_no, own, rival ORDER BY score)
            + (count(*) OVER (PARTITION BY title, run_no, own, rival, score) - 1) / 2 AS r
    FROM (
        SELECT *, unnest([label, other]) AS own, unnest([other, label]) AS rival
        FROM (SELECT *, unnest(range(10))::INT AS other FROM usable_scores) WHERE other <> label
    )
), one_sided AS (
    SELECT title, run_no, own, rival, count(*) AS n, count(*) FILTER (label = own) AS p,
        (sum(r) FILTER (label = own) - p * (p + 1) / 2) / (p * (n - p)) AS auc
    FROM ranked GROUP BY title, run_no, own, rival HAVING p BETWEEN 1 AND n - 1
)
SELECT a.title, a.run_no, a.own AS class_a, b.own AS class_b, a.n, a.auc AS auc_a, b.auc AS auc_b,
    (a.auc + b.auc) / 2 AS pair_auc, avg(pair_auc) OVER (PARTITION BY a.title, a.run_no) AS macro_auc
FROM one_sided a
JOIN one_sided b ON a.title = b.title AND a.run_no = b.run_no AND a.own = b.rival AND a.rival = b.own
WHERE a.own < b.own
