-- Export-dialect windows per pool-day: trailing means, population deviation, counters, growth, forward targets.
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
)
SELECT pool_address, date, tx_count, tx_count_3d_avg, tx_count_7d_avg, tx_count_7d_std, tx_count_cumulative,
       days_since_start, day_number, tx_growth_rate, target_tx_3d_ahead, target_tx_3d_avg_ahead,
       target_tx_7d_ahead, target_tx_7d_avg_ahead
FROM rolled
