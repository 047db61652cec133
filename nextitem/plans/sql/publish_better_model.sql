-- publish_better_model: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT DISTINCT seq, transactID, itemID, ts < TIMESTAMP '2026-02-23 00:00:00' AS training FROM translog
    WHERE ts IS NOT NULL AND transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT training, itemID AS antecedent, lead(itemID) OVER (PARTITION BY training, transactID ORDER BY seq) AS consequent FROM kept
),
counts AS (
    SELECT training, antecedent, consequent, count(*) AS n FROM pairs
    WHERE consequent IS NOT NULL AND antecedent <> consequent GROUP BY ALL
),
er AS (
    SELECT antecedent, consequent, n::DOUBLE / (sum(n) OVER (PARTITION BY antecedent))::DOUBLE AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM counts LEFT JOIN rewards r ON r.state = consequent WHERE training
),
w9 AS (
    SELECT er.antecedent AS state, max(er.p * 0.001953125::DOUBLE * er.R + 0.0) AS w FROM er GROUP BY ALL
),
w8 AS (
    SELECT er.antecedent AS state, max(er.p * 0.00390625::DOUBLE * er.R + coalesce(w9.w, 0.0)) AS w
    FROM er LEFT JOIN w9 ON w9.state = er.consequent GROUP BY ALL
),
w7 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0078125::DOUBLE * er.R + coalesce(w8.w, 0.0)) AS w
    FROM er LEFT JOIN w8 ON w8.state = er.consequent GROUP BY ALL
),
w6 AS (
    SELECT er.antecedent AS state, max(er.p * 0.015625::DOUBLE * er.R + coalesce(w7.w, 0.0)) AS w
    FROM er LEFT JOIN w7 ON w7.state = er.consequent GROUP BY ALL
),
w5 AS (
    SELECT er.antecedent AS state, max(er.p * 0.03125::DOUBLE * er.R + coalesce(w6.w, 0.0)) AS w
    FROM er LEFT JOIN w6 ON w6.state = er.consequent GROUP BY ALL
),
w4 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0625::DOUBLE * er.R + coalesce(w5.w, 0.0)) AS w
    FROM er LEFT JOIN w5 ON w5.state = er.consequent GROUP BY ALL
),
w3 AS (
    SELECT er.antecedent AS state, max(er.p * 0.125::DOUBLE * er.R + coalesce(w4.w, 0.0)) AS w
    FROM er LEFT JOIN w4 ON w4.state = er.consequent GROUP BY ALL
),
w2 AS (
    SELECT er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.state = er.consequent GROUP BY ALL
),
w1 AS (
    SELECT er.antecedent AS state, max(er.p * 0.5::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.state = er.consequent GROUP BY ALL
),
fitted AS (
    SELECT er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.state = er.consequent
),
stored AS (
    SELECT premise, conclusion, max(try_cast(trim(value) AS DOUBLE)) AS value FROM model_import
    WHERE isfinite(try_cast(trim(value) AS DOUBLE)) GROUP BY ALL
),
models AS (SELECT 'fresh' AS model, * FROM fitted UNION ALL SELECT 'stored', * FROM stored),
top AS (SELECT * FROM models QUALIFY row_number() OVER (PARTITION BY model, premise ORDER BY value DESC, conclusion) <= 3),
hits AS (
    SELECT model, n, n * coalesce(r.reward, 1.0) AS earned
    FROM top JOIN counts ON NOT training AND premise = antecedent AND conclusion = consequent LEFT JOIN rewards r ON r.state = consequent
),
scores AS (
    SELECT m.model, coalesce(sum(n), 0)::BIGINT AS hits, coalesce(sum(earned), 0)::DOUBLE AS hit_reward
    FROM (VALUES ('fresh'), ('stored')) m(model) LEFT JOIN hits USING (model) GROUP BY ALL
)
SELECT model, hits, hit_reward, row_number() OVER (ORDER BY hit_reward DESC, model DESC) = 1 AS published FROM scores
