WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
),
words AS (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT is_item, id, place,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM words
),
items AS (
    SELECT id AS item_id, run AS shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM (SELECT DISTINCT id, run FROM runs WHERE is_item AND (len(run) = 5 OR place = 1))
),
shingles AS (
    SELECT DISTINCT id AS doc_id, run[1:width] AS shingle
    FROM runs, (SELECT DISTINCT len(shingle) AS width FROM items)
    WHERE NOT is_item
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING 4 * count(*) >= 3 * item_shingles
