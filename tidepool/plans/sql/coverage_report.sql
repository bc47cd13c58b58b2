-- Every day of the headers' span with its stablecoin swaps and pools, and whether it has data.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
stable_pools AS (
  SELECT value AS pool_address FROM consts WHERE list_name = 'seed_pool'
  UNION
  SELECT DISTINCT lower(pool_address) FROM pool_contracts
  WHERE lower(token0) IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND lower(token1) IN (SELECT value FROM consts WHERE list_name = 'stablecoin')
), stable_rows AS (
  SELECT DISTINCT l.tx_hash, l.log_index, l.block_number, lower(l.address) AS pool_address
  FROM logs l WHERE lower(l.topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') AND lower(l.address) IN (SELECT pool_address FROM stable_pools)
), daily_swaps AS (
  SELECT s.block_number, s.log_index, s.tx_hash, s.pool_address, DATE '1970-01-01' + CAST(floor(epoch_us(b.block_time) / 86400000000) AS INTEGER) AS date
  FROM stable_rows s ASOF JOIN blocks b ON s.block_number >= b.block_number
),
days AS (
  SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT min(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks),
    (SELECT max(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
per AS (SELECT date, count(*) AS swaps, count(DISTINCT pool_address) AS pools FROM daily_swaps GROUP BY date)
SELECT d.date, coalesce(p.swaps, 0) AS swaps, coalesce(p.pools, 0) AS pools, coalesce(p.swaps, 0) > 0 AS has_data FROM days d LEFT JOIN per p USING (date)
