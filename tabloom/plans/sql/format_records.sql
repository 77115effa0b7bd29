SELECT c_custkey,
    'Name: ' || coalesce(c_name, 'None') || ', Nation: ' || coalesce(c_nationkey::VARCHAR, 'None')
        || ', Segment: ' || coalesce(c_mktsegment, 'None') AS record_text,
    coalesce(string_agg(DISTINCT o_orderpriority, ', ' ORDER BY o_orderpriority), '') AS priorities
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY ALL
