-- drop_marker_items: reference result in DuckDB over the tables registered as views.
SELECT * FROM translog WHERE itemID IS NOT NULL AND NOT starts_with(itemID, '__')
