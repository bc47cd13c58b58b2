-- Pools of the export table with a row on every date that occurs in it.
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
rolled AS (
  SELECT pool_address, date, tx_count, unique_users,
         avg(tx_count) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tx_count_3d_avg,
         avg(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tx_count_7d_avg,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) < 7 THEN 0.0
              ELSE sqrt((count(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(tx_count * tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - sum(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) / CAST(count(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * count(tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)) END AS tx_count_7d_std,
         sum(tx_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tx_count_cumulative,
         CAST(date - min(date) OVER (PARTITION BY pool_address) AS INTEGER) AS days_since_start,
         CAST(row_number() OVER w AS INTEGER) AS day_number,
         CASE WHEN lag(tx_count) OVER w IS NULL OR lag(tx_count) OVER w = 0 THEN 0.0
              ELSE (tx_count - lag(tx_count) OVER w) / CAST(lag(tx_count) OVER w AS DOUBLE) END AS tx_growth_rate,
         lead(tx_count, 3) OVER w AS target_tx_3d_ahead,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) = 3
              THEN avg(tx_count) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) END AS target_tx_3d_avg_ahead,
         lead(tx_count, 7) OVER w AS target_tx_7d_ahead,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) = 7
              THEN avg(tx_count) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) END AS target_tx_7d_avg_ahead
  FROM metrics
  WINDOW w AS (PARTITION BY pool_address ORDER BY date)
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
described AS (
  SELECT r.*, e.pool_type,
         CASE WHEN e.token0_symbol = '' OR e.token1_symbol = '' THEN 'Unknown Pool'
              ELSE e.token0_symbol || '/' || e.token1_symbol END AS pool_name,
         CASE WHEN e.token0_symbol = '' THEN 'TOKEN0' ELSE e.token0_symbol END AS token0_symbol,
         CASE WHEN e.token1_symbol = '' THEN 'TOKEN1' ELSE e.token1_symbol END AS token1_symbol,
         CAST(coalesce(e.fee_tier, 0) AS INTEGER) AS fee,
         coalesce(e.fee_tier, 0) / 1000000.0 AS fee_percentage,
         coalesce(upper(e.token0_symbol) IN ('USDC','USDT','DAI','FRAX','BUSD','TUSD','USDP','GUSD','LUSD','USDD','GHO','PYUSD'), false) AS s0,
         coalesce(upper(e.token1_symbol) IN ('USDC','USDT','DAI','FRAX','BUSD','TUSD','USDP','GUSD','LUSD','USDD','GHO','PYUSD'), false) AS s1
  FROM rolled r JOIN enriched e USING (pool_address)
), export AS (
  SELECT pool_address, date, tx_count, unique_users, pool_name, token0_symbol, token1_symbol, fee, fee_percentage,
         pool_type, tx_count_3d_avg, tx_count_7d_avg, tx_count_7d_std, tx_count_cumulative, days_since_start,
         day_number, tx_growth_rate, target_tx_3d_ahead, target_tx_3d_avg_ahead, target_tx_7d_ahead,
         target_tx_7d_avg_ahead,
         CASE WHEN s0 AND s1 THEN 'stable_stable' WHEN s0 OR s1 THEN 'stable_other' ELSE 'other' END
           AS stablecoin_pair_type,
         CASE WHEN tx_count < 5 THEN 'low' WHEN tx_count < 20 THEN 'medium' ELSE 'high' END AS activity_level,
         CASE WHEN days_since_start < 7 THEN 'new' WHEN days_since_start < 30 THEN 'young'
              WHEN days_since_start < 90 THEN 'mature' ELSE 'established' END AS pool_maturity,
         CASE WHEN tx_count_7d_avg = 0 THEN NULL
              WHEN tx_count_7d_std / tx_count_7d_avg < 0.3 THEN 'low_vol'
              WHEN tx_count_7d_std / tx_count_7d_avg < 0.7 THEN 'medium_vol' ELSE 'high_vol' END AS volatility_level
  FROM described
)
SELECT pool_address, count(DISTINCT date) AS days FROM export GROUP BY pool_address
HAVING count(DISTINCT date) = (SELECT count(DISTINCT date) FROM export)
