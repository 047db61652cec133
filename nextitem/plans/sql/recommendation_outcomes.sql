-- recommendation_outcomes: reference result in DuckDB over the tables registered as views.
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
n AS (SELECT premise, count(*) AS actions FROM model GROUP BY premise)
SELECT r.request_id,
  CASE WHEN r.state IS NULL THEN 'null_state' WHEN r.amount IS NULL OR r.amount <= 0 THEN 'bad_amount'
       WHEN n.actions IS NULL THEN 'unknown_state' ELSE 'served' END AS outcome,
  (CASE WHEN r.state IS NOT NULL AND r.amount > 0 AND n.actions IS NOT NULL THEN least(r.amount, n.actions) ELSE 0 END)::INTEGER AS items
FROM reqs r LEFT JOIN n ON n.premise = r.state
