WITH lines AS (
    SELECT DISTINCT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND transType = '-1'
),
changes AS (
    SELECT * FROM (SELECT *, lag(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS before FROM lines)
    WHERE before IS NULL OR before <> itemID
),
numbered AS (
    SELECT c.transactID, c.itemID, coalesce(r.reward, 1.0) AS reward,
           row_number() OVER (PARTITION BY c.transactID ORDER BY c.seq) AS i
    FROM changes c LEFT JOIN rewards r ON r.state = c.itemID
),
earned AS (
    SELECT a.transactID, a.i, a.itemID AS premise, sum(b.reward * pow(0.5, b.i - a.i - 1)) AS total
    FROM numbered a JOIN numbered b ON b.transactID = a.transactID AND b.i BETWEEN a.i + 1 AND a.i + 10
    GROUP BY ALL
)
SELECT e.premise, n.itemID AS conclusion, count(*) AS occurrences, avg(e.total) AS value
FROM earned e JOIN numbered n ON n.transactID = e.transactID AND n.i = e.i + 1
GROUP BY e.premise, n.itemID
