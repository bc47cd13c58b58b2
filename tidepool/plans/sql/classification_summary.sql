-- Processed, resolved and failed addresses and each pool type's share of the resolved.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
addresses AS (
  SELECT DISTINCT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS pool_address FROM address_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
pc AS (
  SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1, fee_tier
  FROM pool_contracts
), tk AS (
  SELECT lower(token_address) AS token, arg_min(symbol, token_address) AS symbol,
         arg_min(decimals, token_address) AS decimals
  FROM tokens GROUP BY lower(token_address)
),
run AS (
  SELECT a.pool_address, pc.pool_address IS NOT NULL AS resolved, pc.token0, pc.token1,
         CASE WHEN pc.pool_address IS NOT NULL THEN coalesce(t0.symbol, 'UNKNOWN') END AS token0_symbol,
         CASE WHEN pc.pool_address IS NOT NULL THEN coalesce(t1.symbol, 'UNKNOWN') END AS token1_symbol,
         CASE WHEN pc.pool_address IS NOT NULL THEN coalesce(t0.symbol, 'UNKNOWN') || '/' || coalesce(t1.symbol, 'UNKNOWN') END AS pool_name,
         pc.fee_tier,
         CASE WHEN pc.pool_address IS NOT NULL THEN CASE WHEN pc.token0 = (SELECT value FROM consts WHERE list_name = 'weth') OR pc.token1 = (SELECT value FROM consts WHERE list_name = 'weth') THEN 'eth_paired'
            WHEN pc.token0 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND pc.token1 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') THEN 'stablecoin'
            ELSE 'other' END END AS pool_type
  FROM addresses a LEFT JOIN pc USING (pool_address)
  LEFT JOIN tk t0 ON t0.token = pc.token0 LEFT JOIN tk t1 ON t1.token = pc.token1
),
totals AS (SELECT count(*) AS processed, count(*) FILTER (WHERE resolved) AS resolved FROM run),
types AS (SELECT * FROM (VALUES ('eth_paired'), ('stablecoin'), ('other')) t(pool_type)),
per AS (SELECT pool_type, count(*) AS pools FROM run WHERE resolved GROUP BY pool_type)
SELECT t.pool_type, coalesce(p.pools, 0) AS pools,
       CASE WHEN x.resolved > 0 THEN 100.0 * coalesce(p.pools, 0) / x.resolved END AS share,
       x.processed, x.resolved, x.processed - x.resolved AS failed
FROM types t LEFT JOIN per p USING (pool_type) CROSS JOIN totals x
