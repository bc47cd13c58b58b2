-- Swaps timed by the nearest of the first, middle and last swap's block, ties to the lower.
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
numbered AS (SELECT *, row_number() OVER (ORDER BY block_number, log_index) - 1 AS rn, count(*) OVER () AS n FROM timed),
anchors AS (
  SELECT (SELECT block_number FROM numbered WHERE rn = 0) AS a0,
         (SELECT block_number FROM numbered WHERE rn = n // 2) AS a1,
         (SELECT block_number FROM numbered WHERE rn = n - 1) AS a2
),
picked AS (
  SELECT t.tx_hash, t.log_index, t.block_number,
         CASE WHEN abs(t.block_number - a.a0) <= abs(t.block_number - a.a1) AND abs(t.block_number - a.a0) <= abs(t.block_number - a.a2)
                   AND (abs(t.block_number - a.a0) < abs(t.block_number - a.a1) OR a.a0 <= a.a1)
                   AND (abs(t.block_number - a.a0) < abs(t.block_number - a.a2) OR a.a0 <= a.a2) THEN a.a0
              WHEN abs(t.block_number - a.a1) <= abs(t.block_number - a.a2)
                   AND (abs(t.block_number - a.a1) < abs(t.block_number - a.a2) OR a.a1 <= a.a2) THEN a.a1
              ELSE a.a2 END AS anchor_block
  FROM timed t CROSS JOIN anchors a
)
SELECT p.tx_hash, p.log_index, p.block_number, p.anchor_block, bl.block_time AS timestamp
FROM picked p ASOF LEFT JOIN blocks bl ON p.anchor_block >= bl.block_number
