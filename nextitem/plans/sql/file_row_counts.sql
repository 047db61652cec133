-- file_row_counts: reference result in DuckDB over the tables registered as views.
SELECT file_name, count(*)::BIGINT AS rows FROM translog GROUP BY file_name
