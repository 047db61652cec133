-- train_store_models: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT DISTINCT seq, transactID, itemID, store_id FROM translog JOIN log_files USING (file_name)
    WHERE store_id IS NOT NULL AND transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT store_id, itemID AS antecedent, lead(itemID) OVER (PARTITION BY store_id, transactID ORDER BY seq) AS consequent FROM kept
),
counts AS (
    SELECT store_id, antecedent, consequent, count(*) AS n FROM pairs
    WHERE consequent IS NOT NULL AND antecedent <> consequent GROUP BY ALL
),
er AS (
    SELECT store_id, antecedent, consequent, n::DOUBLE / (sum(n) OVER (PARTITION BY store_id, antecedent))::DOUBLE AS p, 1.0::DOUBLE AS R FROM counts
),
w3 AS (
    SELECT er.store_id, er.antecedent AS state, max(er.p * 0.125::DOUBLE * er.R + 0.0) AS w FROM er GROUP BY ALL
),
w2 AS (
    SELECT er.store_id, er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.store_id = er.store_id AND w3.state = er.consequent GROUP BY ALL
),
w1 AS (
    SELECT er.store_id, er.antecedent AS state, max(er.p * 0.5::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.store_id = er.store_id AND w2.state = er.consequent GROUP BY ALL
),
fitted AS (
    SELECT er.store_id, er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.store_id = er.store_id AND w1.state = er.consequent
)
SELECT store_id, premise, conclusion, value FROM fitted
