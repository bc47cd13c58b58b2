-- Swap-topic logs with every day whose 7,200-block range from the day's first block holds them.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
days AS (
  SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT min(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks),
    (SELECT max(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
firsts AS (
  SELECT d.date, coalesce((SELECT min(b.block_number) FROM blocks b
                           WHERE b.block_time >= CAST(d.date AS TIMESTAMP) AT TIME ZONE 'UTC'),
                          (SELECT max(block_number) FROM blocks)) AS block_number
  FROM days d
),
swap_logs AS (
  SELECT DISTINCT tx_hash, log_index, block_number FROM logs WHERE lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap')
)
SELECT s.tx_hash, s.log_index, s.block_number, f.date
FROM swap_logs s JOIN firsts f ON s.block_number BETWEEN f.block_number AND f.block_number + 7199
