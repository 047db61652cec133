WITH k AS (
  SELECT DISTINCT seq, regexp_extract(file_name, '_r(.*)\.psv', 1) AS register, transactID AS t, itemID AS item, ts FROM translog
  WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND transType = '-1' AND ts IS NOT NULL
),
p AS (
  SELECT item AS antecedent, lead(item) OVER w AS consequent, t, lead(t) OVER w AS next_t, ts, lead(ts) OVER w AS next_ts
  FROM k WINDOW w AS (PARTITION BY register ORDER BY ts, seq)
)
SELECT antecedent, consequent, count(*) FILTER (t = next_t) AS within_receipt, count(*) FILTER (t <> next_t) AS across_receipts
FROM p WHERE antecedent <> consequent AND (t = next_t OR next_ts <= ts + INTERVAL 60 SECOND)
GROUP BY ALL
