-- next_best_items: reference result in DuckDB over the tables registered as views.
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
    SELECT e.antecedent, e.consequent, e.probability AS p, 1.0::DOUBLE AS R
    FROM edges e 
),
w3 AS (
    SELECT antecedent AS state, max(p * 0.125::DOUBLE * R + 0.0) AS w FROM er GROUP BY antecedent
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
)
SELECT premise, rank, conclusion, value FROM (
  SELECT premise, conclusion, value, row_number() OVER (PARTITION BY premise ORDER BY value DESC, conclusion)::INTEGER AS rank FROM fitted
) WHERE rank <= 3
