-- mark_endings: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, ts FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT transactID, seq, itemID AS antecedent,
           coalesce(lead(itemID) OVER (PARTITION BY transactID ORDER BY seq), '#END#') AS consequent
    FROM kept
)
SELECT transactID, seq, antecedent, consequent FROM pairs
