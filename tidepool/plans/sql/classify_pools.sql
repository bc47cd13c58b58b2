-- Every known pool typed from its two lower-cased token addresses.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
pc AS (SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1 FROM pool_contracts)
SELECT pool_address, CASE WHEN token0 = (SELECT value FROM consts WHERE list_name = 'weth') OR token1 = (SELECT value FROM consts WHERE list_name = 'weth') THEN 'eth_paired'
            WHEN token0 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND token1 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') THEN 'stablecoin'
            ELSE 'other' END AS pool_type FROM pc
