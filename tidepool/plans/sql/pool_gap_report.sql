-- Per pool: active span, active days, missing days and the longest run of missing days.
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
gaps AS (SELECT pool_address, date, date - lag(date) OVER (PARTITION BY pool_address ORDER BY date) - 1 AS gap FROM metrics)
SELECT pool_address, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
       (max(date) - min(date) + 1) - count(*) AS missing_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM gaps GROUP BY pool_address
