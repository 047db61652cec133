-- transactions_spanning_files: reference result in DuckDB over the tables registered as views.
SELECT transactID, count(DISTINCT file_name)::BIGINT AS files, count(DISTINCT seq)::BIGINT AS lines
FROM translog WHERE transactID IS NOT NULL GROUP BY transactID HAVING count(DISTINCT file_name) >= 2
