-- explore_flags: reference result in DuckDB over the tables registered as views.
WITH model AS (
    SELECT premise, conclusion, trim(value, ' 	
')::DOUBLE AS value FROM (
        SELECT premise, conclusion, value FROM model_import
        WHERE regexp_full_match(trim(value, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    ) WHERE isfinite(trim(value, ' 	
')::DOUBLE)
),
reqs AS (SELECT DISTINCT request_id, state, amount FROM requests),
ranked AS (
    SELECT premise, conclusion, value,
           row_number() OVER (PARTITION BY premise ORDER BY value DESC, conclusion) AS rank
    FROM model
),
slots AS (
    SELECT r.request_id, k.rank::INTEGER AS slot, k.conclusion AS item
    FROM reqs r JOIN ranked k ON k.premise = r.state AND k.rank <= r.amount
    WHERE r.state IS NOT NULL AND r.amount > 0
)
SELECT request_id, slot, ('0x' || substr(md5('42|' || request_id || '|' || slot || '|0'), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS explore FROM slots
