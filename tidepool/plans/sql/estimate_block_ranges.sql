-- Per day, block numbers estimated from the head at 00:00:00 and 23:59:59 UTC with 12-second blocks.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT min(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks),
    (SELECT max(DATE '1970-01-01' + CAST(floor(epoch_us(block_time) / 86400000000) AS INTEGER)) FROM blocks) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
head AS (SELECT max(block_number) AS head, arg_max(epoch_us(block_time), block_number) AS head_us FROM blocks)
SELECT d.date,
       h.head + CAST(floor((epoch_us(CAST(d.date AS TIMESTAMP)) - h.head_us) / 12000000.0) AS BIGINT) AS start_block,
       h.head + CAST(floor((epoch_us(CAST(d.date AS TIMESTAMP)) + 86399000000 - h.head_us) / 12000000.0) AS BIGINT) AS end_block
FROM days d CROSS JOIN head h
