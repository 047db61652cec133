-- start_state_distribution: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, ts FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
firsts AS (SELECT transactID, arg_min(itemID, seq) AS item FROM kept GROUP BY transactID)
SELECT item, count(*)::BIGINT AS starts, count(*)::DOUBLE / (SELECT count(*) FROM firsts)::DOUBLE AS share
FROM firsts GROUP BY item
