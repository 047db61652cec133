WITH kept AS (
    SELECT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND transType = '-1'
),
model AS (
    SELECT premise, conclusion, max(v) AS value
    FROM (
        SELECT premise, conclusion, CASE WHEN regexp_full_match(trim(value, E' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                         THEN CAST(trim(value, E' \t\n\r') AS DOUBLE) END AS v
        FROM model_import
    )
    WHERE v IS NOT NULL GROUP BY premise, conclusion
),
last AS (SELECT transactID, arg_max(itemID, seq) AS state FROM kept GROUP BY transactID),
candidates AS (
    SELECT l.transactID, m.conclusion AS item, m.value FROM last l JOIN model m ON m.premise = l.state
    WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.transactID = l.transactID AND k.itemID = m.conclusion)
)
SELECT transactID, rank, item, value
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY transactID ORDER BY value DESC, item) AS INTEGER) AS rank FROM candidates)
WHERE rank <= 3
