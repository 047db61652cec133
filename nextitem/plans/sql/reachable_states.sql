-- reachable_states: reference result in DuckDB over the tables registered as views.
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
e AS (SELECT DISTINCT antecedent AS x, consequent AS y FROM counts),
r1 AS (SELECT x, y FROM e),
r2 AS (SELECT DISTINCT r1.x, e.y FROM r1 JOIN e ON e.x = r1.y),
r3 AS (SELECT DISTINCT r2.x, e.y FROM r2 JOIN e ON e.x = r2.y),
r4 AS (SELECT DISTINCT r3.x, e.y FROM r3 JOIN e ON e.x = r3.y),
allr AS (SELECT * FROM r1 UNION SELECT * FROM r2 UNION SELECT * FROM r3 UNION SELECT * FROM r4)
SELECT e1.x AS state, e1.reach_1, a.reachable FROM
  (SELECT x, count(*)::BIGINT AS reach_1 FROM e GROUP BY x) e1
  JOIN (SELECT x, count(*) FILTER (WHERE x <> y)::BIGINT AS reachable FROM allr GROUP BY x) a ON a.x = e1.x
