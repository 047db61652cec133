-- register_transition_drift: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, regexp_extract(file_name, '_(r[0-9]+)\.', 1) AS register FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
      AND regexp_extract(file_name, '_(r[0-9]+)\.', 1) <> ''
),
pairs AS (
    SELECT register, itemID AS antecedent, lead(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS consequent FROM kept
),
counts AS (
    SELECT register, antecedent, consequent, count(*) AS n FROM pairs
    WHERE consequent IS NOT NULL AND antecedent <> consequent GROUP BY ALL
),
overall AS (
    SELECT antecedent, consequent, sum(n)::DOUBLE / (sum(sum(n)) OVER (PARTITION BY antecedent))::DOUBLE AS p
    FROM counts GROUP BY antecedent, consequent
),
local AS (
    SELECT register, antecedent, consequent, n, n::DOUBLE / (sum(n) OVER (PARTITION BY register, antecedent))::DOUBLE AS q FROM counts
)
SELECT l.register, l.antecedent, sum(l.n)::BIGINT AS pairs,
  0.5 * (sum(abs(l.q - o.p)) + greatest(1.0 - sum(o.p), 0.0)) AS tv_distance
FROM local l JOIN overall o USING (antecedent, consequent)
GROUP BY l.register, l.antecedent
