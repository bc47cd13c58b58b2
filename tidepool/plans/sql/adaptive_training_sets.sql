-- Stablecoin rows split by date with at least seven dates, else by row count in (date, pool) order.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
stable_pools AS (
  SELECT value AS pool_address FROM consts WHERE list_name = 'seed_pool'
  UNION
  SELECT DISTINCT lower(pool_address) FROM pool_contracts
  WHERE lower(token0) IN (SELECT value FROM consts WHERE list_name = 'stablecoin') AND lower(token1) IN (SELECT value FROM consts WHERE list_name = 'stablecoin')
), stable_rows AS (
  SELECT DISTINCT l.tx_hash, l.log_index, l.block_number, lower(l.address) AS pool_address
  FROM logs l WHERE lower(l.topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') AND lower(l.address) IN (SELECT pool_address FROM stable_pools)
), daily_swaps AS (
  SELECT s.block_number, s.log_index, s.tx_hash, s.pool_address, DATE '1970-01-01' + CAST(floor(epoch_us(b.block_time) / 86400000000) AS INTEGER) AS date
  FROM stable_rows s ASOF JOIN blocks b ON s.block_number >= b.block_number
),
pc AS (
  SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0, lower(token1) AS token1, fee_tier
  FROM pool_contracts
), tk AS (
  SELECT lower(token_address) AS token, arg_min(symbol, token_address) AS symbol,
         arg_min(decimals, token_address) AS decimals
  FROM tokens GROUP BY lower(token_address)
),
dmetrics AS (
  SELECT pool_address, date, count(*) AS tx_count, count(DISTINCT tx_hash) AS unique_users FROM daily_swaps GROUP BY 1, 2
), spans AS (
  SELECT pool_address, min(date) AS lo, max(date) AS hi FROM dmetrics GROUP BY pool_address
), grid AS (
  SELECT s.pool_address, CAST(d AS DATE) AS date FROM spans s, range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), filled AS (
  SELECT g.pool_address, g.date, coalesce(m.tx_count, 0) AS tx_count, coalesce(m.unique_users, 0) AS unique_users
  FROM grid g LEFT JOIN dmetrics m USING (pool_address, date)
), denrich AS (
  SELECT pc.pool_address, coalesce(t0.symbol, 'UNKNOWN') AS s0, coalesce(t1.symbol, 'UNKNOWN') AS s1, pc.fee_tier
  FROM (SELECT DISTINCT lower(address) AS pool_address FROM logs
        WHERE lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') AND len(topics) = 3
          AND regexp_full_match(data, '0x[0-9a-fA-F]{320}')) a JOIN pc USING (pool_address)
  LEFT JOIN tk t0 ON t0.token = pc.token0 LEFT JOIN tk t1 ON t1.token = pc.token1
), drolled AS (
  SELECT f.pool_address, f.date, f.tx_count, f.unique_users,
         CASE WHEN e.s0 IS NULL OR e.s1 IS NULL THEN 'Unknown Pool' ELSE e.s0 || '/' || e.s1 END AS pool_name,
         coalesce(e.s0, 'TOKEN0') AS token0_symbol, coalesce(e.s1, 'TOKEN1') AS token1_symbol,
         CAST(coalesce(e.fee_tier, 500) AS INTEGER) AS fee, coalesce(e.fee_tier, 500) / 1000000.0 AS fee_percentage,
         'stablecoin' AS pool_type,
         avg(f.tx_count) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tx_count_3d_avg,
         avg(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tx_count_7d_avg,
         coalesce(CASE WHEN count(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 1 THEN sqrt((count(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(f.tx_count * f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - sum(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) / CAST(count(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * (count(f.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - 1) AS DOUBLE)) END, 0.0) AS tx_count_7d_std,
         sum(f.tx_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tx_count_cumulative,
         CAST(row_number() OVER w - 1 AS INTEGER) AS days_since_start,
         CAST(row_number() OVER w AS INTEGER) AS day_number,
         CASE WHEN lag(f.tx_count) OVER w IS NULL THEN 0.0
              WHEN lag(f.tx_count) OVER w = 0 THEN CASE WHEN f.tx_count = 0 THEN 0.0 ELSE CAST('Infinity' AS DOUBLE) END
              ELSE (f.tx_count - lag(f.tx_count) OVER w) / CAST(lag(f.tx_count) OVER w AS DOUBLE) END AS tx_growth_rate,
         lead(f.tx_count, 3) OVER w AS t3,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) = 3
              THEN avg(f.tx_count) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) END AS a3,
         lead(f.tx_count, 7) OVER w AS t7,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) = 7
              THEN avg(f.tx_count) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) END AS a7
  FROM filled f LEFT JOIN denrich e USING (pool_address)
  WINDOW w AS (PARTITION BY f.pool_address ORDER BY f.date)
), dense AS (
  SELECT pool_address, date, tx_count, unique_users, pool_name, token0_symbol, token1_symbol, fee, fee_percentage,
         pool_type, tx_count_3d_avg, tx_count_7d_avg, tx_count_7d_std, tx_count_cumulative, days_since_start,
         day_number, tx_growth_rate,
         last_value(t3 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target_tx_3d_ahead,
         last_value(a3 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target_tx_3d_avg_ahead,
         last_value(t7 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target_tx_7d_ahead,
         last_value(a7 IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS target_tx_7d_avg_ahead,
         CASE WHEN NOT (contains(pool_name, '/') AND len(list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))) = 2) THEN 'other'
              WHEN list_contains(['USDC','USDT','DAI','FRAX'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[1]) AND list_contains(['USDC','USDT','DAI','FRAX'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[2]) THEN 'major_usd'
              WHEN list_contains(['USDE','SUSDE','USDS','SUSDS'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[1]) OR list_contains(['USDE','SUSDE','USDS','SUSDS'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[2]) THEN 'yield_bearing'
              WHEN list_contains(['EUROC','EURT'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[1]) OR list_contains(['EUROC','EURT'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[2]) THEN 'eur_stablecoin'
              WHEN (list_contains(['USDC','USDT','DAI','FRAX'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[1]) OR list_contains(['TUSD','GUSD','PYUSD','GHO','FRXUSD'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[1])) AND (list_contains(['USDC','USDT','DAI','FRAX'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[2]) OR list_contains(['TUSD','GUSD','PYUSD','GHO','FRXUSD'], list_transform(string_split(pool_name, '/'), lambda x: upper(trim(x)))[2])) THEN 'mixed_usd'
              ELSE 'other' END AS stablecoin_pair_type,
         CASE WHEN tx_count <= 0 THEN NULL WHEN tx_count <= 1 THEN 'very_low' WHEN tx_count <= 5 THEN 'low'
              WHEN tx_count <= 20 THEN 'medium' ELSE 'high' END AS activity_level,
         CASE WHEN days_since_start <= -1 THEN NULL WHEN days_since_start <= 7 THEN 'new' WHEN days_since_start <= 30 THEN 'young'
              WHEN days_since_start <= 90 THEN 'mature' ELSE 'established' END AS pool_maturity,
         CASE WHEN tx_count_7d_std <= 0 THEN NULL WHEN tx_count_7d_std <= 2 THEN 'stable' WHEN tx_count_7d_std <= 10 THEN 'low_vol'
              WHEN tx_count_7d_std <= 50 THEN 'medium_vol' ELSE 'high_vol' END AS volatility_level
  FROM drolled
  WINDOW w AS (PARTITION BY pool_address ORDER BY date)
),
rows_ AS (
  SELECT pool_address, date, tx_count,
         dense_rank() OVER (ORDER BY date) AS dr, row_number() OVER (ORDER BY date, pool_address) AS rn,
         count(*) OVER () AS n FROM dense
), nd AS (SELECT count(DISTINCT date) AS d FROM dense)
SELECT pool_address, date, tx_count,
       CASE WHEN (SELECT d FROM nd) >= 7 THEN CASE WHEN floor(0.8 * (SELECT d FROM nd)) = 0 OR dr <= floor(0.8 * (SELECT d FROM nd)) THEN 'train' ELSE 'test' END
            ELSE CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END END AS split
FROM rows_
