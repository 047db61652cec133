-- next_items_after_two: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT DISTINCT seq, transactID, itemID FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
changes AS (
    SELECT transactID, seq, itemID FROM kept
    QUALIFY itemID IS DISTINCT FROM lag(itemID) OVER (PARTITION BY transactID ORDER BY seq)
),
walks AS (
    SELECT itemID AS previous, lead(itemID) OVER w AS current, lead(itemID, 2) OVER w AS item
    FROM changes WINDOW w AS (PARTITION BY transactID ORDER BY seq)
),
two AS (SELECT previous, current, item, count(*) AS frequency FROM walks WHERE item IS NOT NULL GROUP BY ALL),
one AS (SELECT previous AS current, current AS item, count(*) AS frequency FROM walks WHERE current IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT p.previous, p.current, one.item, CASE WHEN two.item IS NULL THEN 1 ELSE 2 END AS history, coalesce(two.frequency, one.frequency) AS frequency
    FROM (SELECT DISTINCT previous, current FROM walks WHERE current IS NOT NULL) p JOIN one ON one.current = p.current
    LEFT JOIN two ON two.previous = p.previous AND two.current = p.current AND two.item = one.item
)
SELECT previous, current, (row_number() OVER w)::INTEGER AS rank, item, history, frequency FROM listed
WINDOW w AS (PARTITION BY previous, current ORDER BY history DESC, frequency DESC, item) QUALIFY row_number() OVER w <= 3
