-- Swap-topic logs of seed and both-stablecoin pools labelled with the day whose block range holds them.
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
)
SELECT block_number, log_index, tx_hash, pool_address, date FROM daily_swaps
