-- The five busiest pools with distinct senders-or-recipients and a name, ties by address.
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
parts AS (SELECT pool_address, sender AS a FROM timed UNION ALL SELECT pool_address, recipient FROM timed),
per AS (SELECT t.pool_address, t.swaps, u.unique_users FROM
  (SELECT pool_address, count(*) AS swaps FROM timed GROUP BY pool_address) t
  JOIN (SELECT pool_address, count(DISTINCT a) AS unique_users FROM parts GROUP BY pool_address) u USING (pool_address)),
top AS (SELECT * FROM per ORDER BY swaps DESC, pool_address LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY t.swaps DESC, t.pool_address) AS INTEGER) AS rank, t.pool_address,
       coalesce(e.token0_symbol || '/' || e.token1_symbol, t.pool_address) AS pool_name, t.swaps, t.unique_users
FROM top t LEFT JOIN enriched e USING (pool_address)
