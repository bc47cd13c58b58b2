-- Users of each pool by the week of their first swap, and how many of them are active in each week from then on.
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
), used AS (
  SELECT DISTINCT pool_address, addr, CAST(date_trunc('week', date) AS DATE) AS week FROM addrs WHERE date IS NOT NULL
), cohorts AS (
  SELECT pool_address, addr, min(week) AS cohort_week FROM used GROUP BY pool_address, addr
), sizes AS (
  SELECT pool_address, cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY pool_address, cohort_week
), grid AS (
  SELECT s.*, CAST(unnest(range(0, CAST((m.last - s.cohort_week) / 7 AS BIGINT) + 1)) AS INTEGER) AS weeks_later
  FROM sizes s, (SELECT CAST(date_trunc('week', max(date)) AS DATE) AS last FROM timed) m
)
SELECT g.pool_address, g.cohort_week, g.weeks_later, g.cohort_users, count(u.addr) AS active_users
FROM grid g JOIN cohorts c USING (pool_address, cohort_week)
LEFT JOIN used u ON u.pool_address = c.pool_address AND u.addr = c.addr AND u.week = g.cohort_week + 7 * g.weeks_later
GROUP BY ALL
