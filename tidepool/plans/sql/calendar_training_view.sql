-- View rows from 37 days before the day after the latest date, with the count seven calendar days later.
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
view AS (
  SELECT m.pool_address, m.date, m.tx_count, m.unique_users,
         avg(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tx_count_7d_avg,
         avg(m.tx_count) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tx_count_3d_avg,
         coalesce(CASE WHEN count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 1 THEN sqrt((count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(m.tx_count * m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - sum(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) / CAST(count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * (count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - 1) AS DOUBLE)) END, 0.0) AS tx_count_7d_std,
         sum(m.tx_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tx_count_cumulative,
         CAST(row_number() OVER w AS INTEGER) AS days_since_start,
         CASE WHEN lag(m.tx_count) OVER w > 0
              THEN (m.tx_count - lag(m.tx_count) OVER w) / CAST(lag(m.tx_count) OVER w AS DOUBLE) ELSE 0.0 END
           AS tx_growth_rate,
         e.token0_symbol, e.token1_symbol, e.fee_tier, e.pool_type, e.fee_tier / 10000.0 AS fee_percentage
  FROM metrics m JOIN enriched e USING (pool_address)
  WINDOW w AS (PARTITION BY m.pool_address ORDER BY m.date)
)
SELECT v.pool_address, v.date, v.tx_count, v.unique_users, v.tx_count_7d_avg, v.tx_count_3d_avg, v.tx_count_7d_std,
       v.tx_count_cumulative, v.days_since_start, v.tx_growth_rate, v.fee_tier, v.fee_percentage, v.pool_type,
       n.tx_count AS target_tx_7d_ahead, CAST(n.tx_count AS DOUBLE) AS target_tx_7d_avg_ahead
FROM view v LEFT JOIN view n ON n.pool_address = v.pool_address AND n.date = v.date + 7
WHERE v.date >= (SELECT max(date) FROM metrics) + 1 - 37
