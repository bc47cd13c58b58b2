-- Tokens with a listed symbol at an unlisted address, and how many pools and swaps hold them.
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
listed AS (SELECT value AS token, label FROM consts WHERE list_name IN ('weth', 'stablecoin')),
names AS (SELECT upper(trim(label, ' ')) AS plain, min(label) AS listed_symbol FROM listed GROUP BY 1),
counts AS (SELECT pool_address, count(*) AS n FROM timed GROUP BY 1),
held AS (
  SELECT e.*, c.n, upper(token0_symbol) IN ('USDC', 'USDT', 'DAI', 'FRAX', 'BUSD', 'TUSD', 'USDP', 'GUSD', 'LUSD', 'USDD', 'GHO', 'PYUSD')
         AND upper(token1_symbol) IN ('USDC', 'USDT', 'DAI', 'FRAX', 'BUSD', 'TUSD', 'USDP', 'GUSD', 'LUSD', 'USDD', 'GHO', 'PYUSD') AS stable
  FROM enriched e JOIN counts c USING (pool_address)
)
SELECT t.token_address, t.symbol, n.listed_symbol, count(h.pool_address) AS pools,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS tx_count, count(*) FILTER (WHERE h.stable) AS mislabelled_pools
FROM (SELECT DISTINCT token_address, symbol FROM tokens) t
JOIN names n ON n.plain = upper(trim(t.symbol, ' '))
LEFT JOIN held h ON lower(t.token_address) IN (h.token0, h.token1)
WHERE lower(t.token_address) NOT IN (SELECT token FROM listed)
GROUP BY ALL
