-- keep_transaction_type: reference result in DuckDB over the tables registered as views.
SELECT * FROM translog WHERE coalesce(transType = '-1', false)
