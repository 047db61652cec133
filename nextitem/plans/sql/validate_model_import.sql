-- validate_model_import: reference result in DuckDB over the tables registered as views.
WITH t AS (
    SELECT premise, conclusion, value,
      CASE WHEN regexp_full_match(trim(value, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(trim(value, ' 	
')::DOUBLE) THEN trim(value, ' 	
')::DOUBLE END AS v
    FROM model_import
)
SELECT 'invalid_value' AS issue, count(*) FILTER (WHERE v IS NULL)::BIGINT AS count FROM t
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE v < 0)::BIGINT FROM t
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT premise, conclusion, value FROM t))
UNION ALL SELECT 'conflicting_pair', (SELECT count(*) FROM (SELECT premise, conclusion FROM t WHERE v IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT v) >= 2))
UNION ALL SELECT 'padded_value', count(*) FILTER (WHERE v IS NOT NULL AND value <> trim(value, ' 	
'))::BIGINT FROM t
