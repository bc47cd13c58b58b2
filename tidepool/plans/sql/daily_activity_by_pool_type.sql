-- Per day and pool type (unresolved when unknown): swaps, active pools, summed users, share.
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
typed AS (
  SELECT m.*, coalesce(c.pool_type, 'unresolved') AS pool_type FROM metrics m
  LEFT JOIN (SELECT DISTINCT lower(pool_address) AS pool_address,
                    CASE WHEN lower(token0) = (SELECT value FROM consts WHERE list_name = 'weth') OR lower(token1) = (SELECT value FROM consts WHERE list_name = 'weth') THEN 'eth_paired'
            WHEN lower(token0) IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND lower(token1) IN (SELECT value FROM consts WHERE list_name = 'stablecoin') THEN 'stablecoin'
            ELSE 'other' END AS pool_type FROM pool_contracts) c USING (pool_address)
), per AS (
  SELECT date, pool_type, sum(tx_count) AS swaps, count(*) AS active_pools, sum(unique_users) AS user_sum FROM typed GROUP BY 1, 2
)
SELECT date, pool_type, swaps, active_pools, user_sum, 100.0 * swaps / sum(swaps) OVER (PARTITION BY date) AS share FROM per
