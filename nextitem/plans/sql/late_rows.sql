-- late_rows: reference result in DuckDB over the tables registered as views.
WITH lines AS (SELECT DISTINCT seq, file_name, ts FROM translog WHERE ts IS NOT NULL),
m AS (
    SELECT seq, file_name, ts,
           max(ts) OVER (PARTITION BY file_name ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM lines
)
SELECT seq, file_name, ts, (epoch_us(prior) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM m WHERE prior IS NOT NULL AND (epoch_us(prior) - epoch_us(ts)) / 1000000.0 > 3600
