-- validate_rewards: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, ts FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
items AS (SELECT DISTINCT itemID AS item FROM kept)
SELECT 'null_reward' AS issue, count(*) FILTER (WHERE reward IS NULL)::BIGINT AS count FROM rewards
UNION ALL SELECT 'zero_reward', count(*) FILTER (WHERE reward = 0)::BIGINT FROM rewards
UNION ALL SELECT 'negative_reward', count(*) FILTER (WHERE reward < 0)::BIGINT FROM rewards
UNION ALL SELECT 'unused_state', count(*)::BIGINT FROM rewards WHERE state NOT IN (SELECT item FROM items)
UNION ALL SELECT 'case_variant', count(*)::BIGINT FROM rewards
    WHERE state NOT IN (SELECT item FROM items) AND lower(state) IN (SELECT lower(item) FROM items)
