-- compare_models: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, ts FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT transactID, seq, itemID AS antecedent,
           lead(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS consequent,
           lead(ts) OVER (PARTITION BY transactID ORDER BY seq) AS next_ts
    FROM kept
),
counts AS (
    SELECT antecedent, consequent, count(*)::BIGINT AS frequency
    FROM pairs WHERE consequent IS NOT NULL AND antecedent <> consequent
    GROUP BY antecedent, consequent
),
edges AS (
    SELECT antecedent, consequent,
           frequency::DOUBLE / (sum(frequency) OVER (PARTITION BY antecedent))::DOUBLE AS probability
    FROM counts
),
er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
w9 AS (
    SELECT antecedent AS state, max(p * 0.001953125::DOUBLE * R + 0.0) AS w FROM er GROUP BY antecedent
),
w8 AS (
    SELECT er.antecedent AS state, max(er.p * 0.00390625::DOUBLE * er.R + coalesce(w9.w, 0.0)) AS w
    FROM er LEFT JOIN w9 ON w9.state = er.consequent GROUP BY er.antecedent
),
w7 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0078125::DOUBLE * er.R + coalesce(w8.w, 0.0)) AS w
    FROM er LEFT JOIN w8 ON w8.state = er.consequent GROUP BY er.antecedent
),
w6 AS (
    SELECT er.antecedent AS state, max(er.p * 0.015625::DOUBLE * er.R + coalesce(w7.w, 0.0)) AS w
    FROM er LEFT JOIN w7 ON w7.state = er.consequent GROUP BY er.antecedent
),
w5 AS (
    SELECT er.antecedent AS state, max(er.p * 0.03125::DOUBLE * er.R + coalesce(w6.w, 0.0)) AS w
    FROM er LEFT JOIN w6 ON w6.state = er.consequent GROUP BY er.antecedent
),
w4 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0625::DOUBLE * er.R + coalesce(w5.w, 0.0)) AS w
    FROM er LEFT JOIN w5 ON w5.state = er.consequent GROUP BY er.antecedent
),
w3 AS (
    SELECT er.antecedent AS state, max(er.p * 0.125::DOUBLE * er.R + coalesce(w4.w, 0.0)) AS w
    FROM er LEFT JOIN w4 ON w4.state = er.consequent GROUP BY er.antecedent
),
w2 AS (
    SELECT er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.state = er.consequent GROUP BY er.antecedent
),
w1 AS (
    SELECT er.antecedent AS state, max(er.p * 0.5::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.state = er.consequent GROUP BY er.antecedent
),
fitted AS (
    SELECT er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.state = er.consequent
),
model AS (
    SELECT premise, conclusion, trim(value, ' 	
')::DOUBLE AS value FROM (
        SELECT premise, conclusion, value FROM model_import
        WHERE regexp_full_match(trim(value, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    ) WHERE isfinite(trim(value, ' 	
')::DOUBLE)
),
old AS (SELECT premise, arg_min(conclusion, (-value, conclusion)) AS best FROM model GROUP BY premise),
new AS (SELECT premise, arg_min(conclusion, (-value, conclusion)) AS best FROM fitted GROUP BY premise)
SELECT coalesce(o.premise, n.premise) AS premise, o.best AS old_best, n.best AS new_best,
  NOT coalesce(o.best IS NOT NULL AND n.best IS NOT NULL AND o.best = n.best, false) AS changed
FROM old o FULL JOIN new n ON o.premise = n.premise
