-- self_transition_counts: reference result in DuckDB over the tables registered as views.
WITH lines AS (
    SELECT DISTINCT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
p AS (SELECT itemID AS a, lead(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS c FROM lines)
SELECT a AS item, count(*)::BIGINT AS self_pairs FROM p WHERE a = c GROUP BY a
