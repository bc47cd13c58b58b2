-- Swaps timed by the middle block of their 1,000-block batch from the first swap block.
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
bounds AS (SELECT min(block_number) AS lo, max(block_number) AS hi FROM timed),
mids AS (
  SELECT t.tx_hash, t.log_index, t.block_number,
         CAST(floor((b.lo + floor((t.block_number - b.lo) / 1000) * 1000
                     + least(b.lo + floor((t.block_number - b.lo) / 1000) * 1000 + 999, b.hi)) / 2) AS BIGINT) AS mid_block
  FROM timed t CROSS JOIN bounds b
)
SELECT m.tx_hash, m.log_index, m.block_number, m.mid_block, bl.block_time AS timestamp
FROM mids m ASOF LEFT JOIN blocks bl ON m.mid_block >= bl.block_number
