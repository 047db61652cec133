-- quarantine_bad_log_rows: reference result in DuckDB over the tables registered as views.
SELECT seq, reason FROM (SELECT seq, CASE WHEN transactID IS NULL THEN 'null_transaction'
         WHEN itemID IS NULL THEN 'null_item'
         WHEN starts_with(itemID, '__') THEN 'marker_item'
         WHEN NOT coalesce(transType = '-1', false) THEN 'not_sale_line' END AS reason FROM translog) WHERE reason IS NOT NULL
