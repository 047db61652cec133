WITH k AS (
  SELECT DISTINCT transactID AS t, itemID AS item FROM translog
  WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND transType = '-1'
),
n AS (SELECT count(DISTINCT t) AS n FROM k),
c AS (SELECT item, count(*) AS n FROM k GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS transactions FROM k a JOIN k b ON a.t = b.t AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, transactions, transactions * n.n / (a.n * b.n) AS lift
FROM p JOIN c a ON a.item = item_a JOIN c b ON b.item = item_b, n
WHERE 1000 * transactions >= n.n
