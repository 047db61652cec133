-- transaction_stats: reference result in DuckDB over the tables registered as views.
SELECT transactID, count(DISTINCT seq)::BIGINT AS lines,
  count(DISTINCT seq) FILTER (WHERE itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false))::BIGINT AS kept_lines,
  count(DISTINCT itemID) FILTER (WHERE itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false))::BIGINT AS distinct_items,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM translog WHERE transactID IS NOT NULL GROUP BY transactID
