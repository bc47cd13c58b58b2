-- Seed pools plus pools created with two stablecoins from a million blocks before the logs' first block.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
created AS (
  SELECT DISTINCT tx_hash, log_index, block_number, topics, data FROM logs
  WHERE lower(address) = (SELECT value FROM consts WHERE list_name = 'factory')
    AND lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'pool_created')
), shaped AS (
  SELECT *, len(topics) = 4 AND regexp_full_match(data, '0x[0-9a-fA-F]{128}') AS a,
            len(topics) = 1 AND regexp_full_match(data, '0x[0-9a-fA-F]{320}') AS b
  FROM created
),
decoded AS (
  SELECT block_number,
         CASE WHEN a THEN '0x' || lower(right(topics[2], 40)) ELSE '0x' || right(lower(substr(data, 3, 64)), 40) END AS token0,
         CASE WHEN a THEN '0x' || lower(right(topics[3], 40)) ELSE '0x' || right(lower(substr(data, 67, 64)), 40) END AS token1,
         CASE WHEN a THEN '0x' || right(lower(substr(data, 67, 64)), 40) ELSE '0x' || right(lower(substr(data, 259, 64)), 40) END AS pool_address
  FROM shaped WHERE a OR b
), found AS (
  SELECT DISTINCT pool_address FROM decoded
  WHERE token0 IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND token1 IN (SELECT value FROM consts WHERE list_name = 'stablecoin')
    AND block_number BETWEEN (SELECT min(block_number) FROM logs) - 1000000 AND (SELECT max(block_number) FROM logs)
)
SELECT value AS pool_address, 'seed' AS source FROM consts WHERE list_name = 'seed_pool'
UNION ALL
SELECT pool_address, 'created' FROM found WHERE pool_address NOT IN (SELECT value FROM consts WHERE list_name = 'seed_pool')
