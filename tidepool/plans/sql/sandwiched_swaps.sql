-- Swaps between two opposite swaps of another address in the same pool and block, each in its own transaction.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
swaps AS (
  SELECT DISTINCT tx_hash, log_index, block_number, lower(address) AS pool_address,
         '0x' || lower(right(topics[2], 40)) AS sender, '0x' || lower(right(topics[3], 40)) AS recipient,
         lower(substr(data, 3, 64)) AS word0
  FROM logs
  WHERE lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') AND len(topics) = 3
    AND regexp_full_match(data, '0x[0-9a-fA-F]{320}')
), timed AS (
  SELECT s.*, b.block_time, DATE '1970-01-01' + CAST(floor(epoch_us(b.block_time) / 86400000000) AS INTEGER) AS date
  FROM swaps s ASOF LEFT JOIN blocks b ON s.block_number >= b.block_number
),
sided AS (
  SELECT *, CASE WHEN word0 = repeat('0', 64) THEN NULL WHEN word0 >= '8' THEN -1 ELSE 1 END AS side FROM timed
)
SELECT v.tx_hash, v.log_index, f.recipient AS attacker, v.recipient, v.pool_address, v.block_number, v.date,
       max(f.log_index) AS front_log_index, min(b.log_index) AS back_log_index
FROM sided v
JOIN sided f ON f.pool_address = v.pool_address AND f.block_number = v.block_number AND f.side = v.side
  AND f.log_index < v.log_index AND f.tx_hash <> v.tx_hash AND f.recipient <> v.recipient
JOIN sided b ON b.pool_address = v.pool_address AND b.block_number = v.block_number AND b.side = -v.side
  AND b.log_index > v.log_index AND b.tx_hash <> v.tx_hash AND b.tx_hash <> f.tx_hash AND b.recipient = f.recipient
GROUP BY ALL
