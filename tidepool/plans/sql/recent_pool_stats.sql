-- The oracle pool's last seven days with rolling statistics over its whole history.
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
feat AS (
  SELECT m.pool_address, m.date, m.tx_count, m.unique_users,
         avg(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tx_count_7d_avg,
         CASE WHEN count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) > 1 THEN sqrt((count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(m.tx_count * m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - sum(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sum(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) / CAST(count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * (count(m.tx_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - 1) AS DOUBLE)) END AS tx_count_7d_std,
         avg(m.tx_count) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tx_count_3d_avg,
         sum(m.tx_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tx_count_cumulative,
         lag(m.tx_count) OVER w AS prev_tx_count,
         CASE WHEN lag(m.tx_count) OVER w > 0
              THEN (m.tx_count - lag(m.tx_count) OVER w) / CAST(lag(m.tx_count) OVER w AS DOUBLE) ELSE 0.0 END AS tx_growth_rate,
         max(m.date) OVER (PARTITION BY m.pool_address) AS latest
  FROM metrics m
  WINDOW w AS (PARTITION BY m.pool_address ORDER BY m.date)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pool_address ORDER BY date DESC) AS from_end FROM feat WHERE pool_address = (SELECT value FROM consts WHERE list_name = 'oracle_pool'))
SELECT pool_address, date, tx_count, unique_users, tx_count_7d_avg, tx_count_7d_std, tx_count_3d_avg, tx_count_cumulative
FROM ranked WHERE from_end <= 7
