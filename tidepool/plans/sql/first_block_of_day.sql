-- Per day of the headers, the first block at or after UTC midnight, else the head.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT min(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks),
    (SELECT max(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
firsts AS (
  SELECT d.date, coalesce((SELECT min(b.block_number) FROM blocks b
                           WHERE b.block_time >= CAST(d.date AS TIMESTAMP) AT TIME ZONE 'UTC'),
                          (SELECT max(block_number) FROM blocks)) AS block_number
  FROM days d
)
SELECT date, block_number FROM firsts
