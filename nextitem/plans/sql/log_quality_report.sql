-- log_quality_report: reference result in DuckDB over the tables registered as views.
WITH r AS (SELECT seq, ts, CASE WHEN transactID IS NULL THEN 'null_transaction'
         WHEN itemID IS NULL THEN 'null_item'
         WHEN starts_with(itemID, '__') THEN 'marker_item'
         WHEN NOT coalesce(transType = '-1', false) THEN 'not_sale_line' END AS reason FROM translog)
SELECT 'total_rows' AS measure, count(*)::BIGINT AS rows FROM r
UNION ALL SELECT 'repeated_rows', (count(*) - count(DISTINCT seq))::BIGINT FROM r
UNION ALL SELECT 'null_transaction', count(*) FILTER (WHERE reason = 'null_transaction')::BIGINT FROM r
UNION ALL SELECT 'null_item', count(*) FILTER (WHERE reason = 'null_item')::BIGINT FROM r
UNION ALL SELECT 'marker_item', count(*) FILTER (WHERE reason = 'marker_item')::BIGINT FROM r
UNION ALL SELECT 'not_sale_line', count(*) FILTER (WHERE reason = 'not_sale_line')::BIGINT FROM r
UNION ALL SELECT 'kept_rows', count(*) FILTER (WHERE reason IS NULL)::BIGINT FROM r
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL)::BIGINT FROM r
