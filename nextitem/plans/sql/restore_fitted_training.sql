-- restore_fitted_training: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT DISTINCT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT itemID AS antecedent, coalesce(lead(itemID) OVER (PARTITION BY transactID ORDER BY seq), '#END#') AS consequent FROM kept
),
counts AS (
    SELECT antecedent, consequent, count(*) AS n FROM pairs WHERE antecedent <> consequent GROUP BY ALL
),
er AS (
    SELECT antecedent, consequent, n::DOUBLE / (sum(n) OVER (PARTITION BY antecedent))::DOUBLE AS p, coalesce(r.reward, 2.0)::DOUBLE AS R
    FROM counts LEFT JOIN rewards r ON r.state = consequent
),
w5 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0009765625::DOUBLE * er.R + 0.0) AS w FROM er GROUP BY ALL
),
w4 AS (
    SELECT er.antecedent AS state, max(er.p * 0.00390625::DOUBLE * er.R + coalesce(w5.w, 0.0)) AS w
    FROM er LEFT JOIN w5 ON w5.state = er.consequent GROUP BY ALL
),
w3 AS (
    SELECT er.antecedent AS state, max(er.p * 0.015625::DOUBLE * er.R + coalesce(w4.w, 0.0)) AS w
    FROM er LEFT JOIN w4 ON w4.state = er.consequent GROUP BY ALL
),
w2 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0625::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.state = er.consequent GROUP BY ALL
),
w1 AS (
    SELECT er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.state = er.consequent GROUP BY ALL
),
fitted AS (
    SELECT er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.state = er.consequent
)
SELECT premise, conclusion, value FROM fitted
