-- ETH price in USD from the oracle pool's snapshot, or 2500 as a fallback.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
pc AS (
  SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1, fee_tier
  FROM pool_contracts
), tk AS (
  SELECT lower(token_address) AS token, arg_min(symbol, token_address) AS symbol,
         arg_min(decimals, token_address) AS decimals
  FROM tokens GROUP BY lower(token_address)
),
snap AS (
  SELECT lower(pool_address) AS pool_address, arg_max(lower(protocol), block_number) AS protocol,
         arg_max(lower(token0), block_number) AS token0, arg_max(lower(token1), block_number) AS token1,
         arg_max(reserve0, block_number) AS reserve0, arg_max(reserve1, block_number) AS reserve1,
         arg_max(sqrt_price_x96, block_number) AS sqrt_price_x96, arg_max(fee_tier, block_number) AS fee_tier
  FROM pool_snapshots GROUP BY lower(pool_address)
), dec AS (
  SELECT s.*, coalesce(t0.decimals, 18) AS dec0, coalesce(t1.decimals, 18) AS dec1,
         CASE WHEN regexp_full_match(s.sqrt_price_x96, '-?[0-9]+')
              THEN pow(CAST(s.sqrt_price_x96 AS DOUBLE) / pow(2, 96), 2) * pow(10, coalesce(t0.decimals, 18)) / pow(10, coalesce(t1.decimals, 18)) END AS v3_price,
         CASE WHEN regexp_full_match(s.reserve0, '-?[0-9]+') THEN CAST(s.reserve0 AS DOUBLE) / pow(10, coalesce(t0.decimals, 18)) END AS r0,
         CASE WHEN regexp_full_match(s.reserve1, '-?[0-9]+') THEN CAST(s.reserve1 AS DOUBLE) / pow(10, coalesce(t1.decimals, 18)) END AS r1
  FROM snap s LEFT JOIN tk t0 ON t0.token = s.token0 LEFT JOIN tk t1 ON t1.token = s.token1
), oracle AS (
  SELECT max(CASE WHEN v3_price > 0 THEN CASE WHEN token0 = (SELECT value FROM consts WHERE list_name = 'weth') THEN v3_price WHEN token1 = (SELECT value FROM consts WHERE list_name = 'weth') THEN 1.0 / v3_price END END) AS p
  FROM dec WHERE pool_address = (SELECT value FROM consts WHERE list_name = 'oracle_pool')
)
SELECT coalesce(p, 2500.0) AS eth_price_usd, CASE WHEN p IS NULL THEN 'fallback' ELSE 'oracle' END AS source FROM oracle
