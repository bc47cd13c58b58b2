-- Stored daily metrics after collecting the latest swap day for pools of the updated dimension.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
swaps AS (
  SELECT DISTINCT tx_hash, log_index, block_number, lower(address) AS pool_address,
         '0x' || lower(right(topics[2], 40)) AS sender, '0x' || lower(right(topics[3], 40)) AS recipient
  FROM logs
  WHERE lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') AND len(topics) = 3
    AND regexp_full_match(data, '0x[0-9a-fA-F]{320}')
), timed AS (
  SELECT s.*, b.block_time, DATE '1970-01-01' + CAST(floor(epoch_us(b.block_time) / 86400000000) AS INTEGER) AS date
  FROM swaps s ASOF LEFT JOIN blocks b ON s.block_number >= b.block_number
),
addrs AS (
  SELECT pool_address, date, sender AS addr FROM timed
  UNION ALL
  SELECT pool_address, date, recipient AS addr FROM timed
), metrics AS (
  SELECT t.pool_address, t.date, t.tx_count, u.unique_users
  FROM (SELECT pool_address, date, count(*) AS tx_count FROM timed GROUP BY pool_address, date) t
  JOIN (SELECT pool_address, date, count(DISTINCT addr) AS unique_users FROM addrs GROUP BY pool_address, date) u
    USING (pool_address, date)
),
pc AS (
  SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1, fee_tier
  FROM pool_contracts
), tk AS (
  SELECT lower(token_address) AS token, arg_min(symbol, token_address) AS symbol,
         arg_min(decimals, token_address) AS decimals
  FROM tokens GROUP BY lower(token_address)
),
day_pools AS (
  SELECT pool_address FROM stored_pools
  UNION SELECT DISTINCT pool_address FROM timed JOIN pc USING (pool_address) WHERE date = (SELECT max(date) FROM timed)
), incoming AS (
  SELECT * FROM metrics WHERE date = (SELECT max(date) FROM timed) AND pool_address IN (SELECT pool_address FROM day_pools)
)
SELECT coalesce(s.pool_address, i.pool_address) AS pool_address, coalesce(s.date, i.date) AS date,
       CASE WHEN i.pool_address IS NOT NULL THEN i.tx_count ELSE s.tx_count END AS tx_count,
       CASE WHEN i.pool_address IS NOT NULL THEN i.unique_users ELSE s.unique_users END AS unique_users,
       coalesce(s.created_at, CAST((SELECT max(date) FROM timed) AS TIMESTAMP) + INTERVAL 86399 SECOND) AS created_at,
       CASE WHEN i.pool_address IS NOT NULL THEN CAST((SELECT max(date) FROM timed) AS TIMESTAMP) + INTERVAL 86399 SECOND
            ELSE s.updated_at END AS updated_at
FROM stored_daily_metrics s FULL OUTER JOIN incoming i ON s.pool_address = i.pool_address AND s.date = i.date
