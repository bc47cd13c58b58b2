-- Summary of collecting the latest swap day: swaps, active, new, saved and skipped pools, mean, blocks.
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
pc AS (
  SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1, fee_tier
  FROM pool_contracts
), tk AS (
  SELECT lower(token_address) AS token, arg_min(symbol, token_address) AS symbol,
         arg_min(decimals, token_address) AS decimals
  FROM tokens GROUP BY lower(token_address)
),
enriched AS (
  SELECT pc.pool_address, pc.token0, pc.token1, pc.fee_tier,
         coalesce(t0.symbol, 'UNKNOWN') AS token0_symbol, coalesce(t1.symbol, 'UNKNOWN') AS token1_symbol,
         coalesce(t0.decimals, 18) AS token0_decimals, coalesce(t1.decimals, 18) AS token1_decimals,
         CASE WHEN pc.token0 = (SELECT value FROM consts WHERE list_name = 'weth') OR pc.token1 = (SELECT value FROM consts WHERE list_name = 'weth') THEN 'eth_paired'
            WHEN pc.token0 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND pc.token1 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') THEN 'stablecoin'
            ELSE 'other' END AS pool_type
  FROM (SELECT DISTINCT pool_address FROM timed) a JOIN pc USING (pool_address)
  LEFT JOIN tk t0 ON t0.token = pc.token0
  LEFT JOIN tk t1 ON t1.token = pc.token1
),
day_swaps AS (SELECT * FROM timed WHERE date = (SELECT max(date) FROM timed)),
active AS (SELECT DISTINCT pool_address FROM day_swaps),
day_resolved AS (SELECT DISTINCT pool_address FROM active JOIN pc USING (pool_address))
SELECT (SELECT max(date) FROM timed) AS run_date,
       (SELECT count(*) FROM day_swaps) AS swaps_collected,
       (SELECT count(*) FROM active) AS pools_active,
       (SELECT count(*) FROM active WHERE pool_address NOT IN (SELECT pool_address FROM stored_pools)) AS pools_new,
       (SELECT count(*) FROM active WHERE pool_address IN (SELECT pool_address FROM stored_pools)
                                       OR pool_address IN (SELECT pool_address FROM day_resolved)) AS metrics_saved,
       (SELECT count(*) FROM active) - (SELECT count(*) FROM active WHERE pool_address IN (SELECT pool_address FROM stored_pools)
                                       OR pool_address IN (SELECT pool_address FROM day_resolved)) AS metrics_skipped,
       CASE WHEN (SELECT count(*) FROM active) > 0 THEN (SELECT count(*) FROM day_swaps) / CAST((SELECT count(*) FROM active) AS DOUBLE) END AS avg_swaps_per_pool,
       (SELECT min(block_number) FROM day_swaps) AS start_block,
       (SELECT max(block_number) FROM day_swaps) AS end_block
