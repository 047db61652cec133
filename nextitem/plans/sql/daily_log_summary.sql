-- daily_log_summary: reference result in DuckDB over the tables registered as views.
SELECT ts::DATE AS day, count(DISTINCT seq)::BIGINT AS lines,
  count(DISTINCT seq) FILTER (WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false))::BIGINT AS kept_lines,
  count(DISTINCT transactID) FILTER (WHERE transactID IS NOT NULL AND itemID IS NOT NULL AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false))::BIGINT AS transactions
FROM translog GROUP BY 1
