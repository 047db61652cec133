-- best_item_stability: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT DISTINCT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT ('0x' || substr(md5(transactID), 1, 8))::BIGINT % 5 AS fold, itemID AS antecedent,
           lead(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS consequent
    FROM kept
),
counts AS (
    SELECT m.left_out, antecedent, consequent, count(*) AS n FROM pairs JOIN range(-1, 5) m(left_out) ON fold <> m.left_out
    WHERE consequent IS NOT NULL AND antecedent <> consequent GROUP BY ALL
),
er AS (
    SELECT left_out, antecedent, consequent, n::DOUBLE / (sum(n) OVER (PARTITION BY left_out, antecedent))::DOUBLE AS p, 1.0::DOUBLE AS R FROM counts
),
w3 AS (
    SELECT er.left_out, er.antecedent AS state, max(er.p * 0.125::DOUBLE * er.R + 0.0) AS w FROM er GROUP BY ALL
),
w2 AS (
    SELECT er.left_out, er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.left_out = er.left_out AND w3.state = er.consequent GROUP BY ALL
),
w1 AS (
    SELECT er.left_out, er.antecedent AS state, max(er.p * 0.5::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.left_out = er.left_out AND w2.state = er.consequent GROUP BY ALL
),
fitted AS (
    SELECT er.left_out, er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.left_out = er.left_out AND w1.state = er.consequent
),
best AS (
    SELECT left_out, premise, conclusion AS item, value FROM fitted
    QUALIFY row_number() OVER (PARTITION BY left_out, premise ORDER BY value DESC, conclusion) = 1
)
SELECT a.premise, a.item, a.value, count(b.item)::INTEGER AS agreeing
FROM best a LEFT JOIN best b ON b.premise = a.premise AND b.item = a.item AND b.left_out >= 0
WHERE a.left_out = -1 GROUP BY ALL
