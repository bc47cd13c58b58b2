-- Sold and bought token of Curve exchange logs from the pool's coin list.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
probes AS (
  SELECT lower(pool_address) AS pool_address, coin_index,
         min(CASE WHEN regexp_full_match(coin, '0x[0-9a-fA-F]{40}')
                       AND lower(coin) <> '0x0000000000000000000000000000000000000000' THEN lower(coin)
                  WHEN regexp_full_match(underlying_coin, '0x[0-9a-fA-F]{40}')
                       AND lower(underlying_coin) <> '0x0000000000000000000000000000000000000000'
                    THEN lower(underlying_coin) END) AS coin
  FROM pool_coins WHERE coin_index BETWEEN 0 AND 7
  GROUP BY lower(pool_address), coin_index
), present AS (
  SELECT * FROM probes WHERE coin IS NOT NULL
), first_gap AS (
  SELECT p.pool_address, min(i.i) AS n_coins
  FROM (SELECT DISTINCT pool_address FROM present) p CROSS JOIN range(0, 9) i(i)
  LEFT JOIN present q ON q.pool_address = p.pool_address AND q.coin_index = i.i
  WHERE q.coin IS NULL
  GROUP BY p.pool_address
), coin_lists AS (
  SELECT g.pool_address, list(q.coin ORDER BY q.coin_index) AS coins, CAST(g.n_coins AS INTEGER) AS n_coins
  FROM first_gap g JOIN present q ON q.pool_address = g.pool_address AND q.coin_index < g.n_coins
  WHERE g.n_coins > 0
  GROUP BY g.pool_address, g.n_coins
),
curve_logs AS (
  SELECT DISTINCT tx_hash, log_index, block_number, lower(address) AS pool_address, data
  FROM logs WHERE lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'curve_exchange')
), curve_idx AS (
  SELECT l.*, c.coins, c.n_coins, CASE WHEN regexp_full_match(l.data, '0x([0-9a-fA-F]{64})*') THEN (length(l.data) - 2) // 64 END AS n_words FROM curve_logs l JOIN coin_lists c USING (pool_address)
), curve AS (
  SELECT tx_hash, log_index, block_number, pool_address, 'Curve' AS protocol,
         CASE WHEN n_words = 4 THEN CASE WHEN left(lower(substr(data, 3, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 3, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END WHEN n_words IN (2, 3) THEN 0 END AS sold,
         CASE WHEN n_words = 4 THEN CASE WHEN left(lower(substr(data, 131, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 131, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END WHEN n_words IN (2, 3) THEN 1 END AS bought,
         coins, n_coins
  FROM curve_idx
), curve_ok AS (
  SELECT tx_hash, log_index, block_number, pool_address, protocol,
         coins[CAST(sold AS INTEGER) + 1] AS input_token, coins[CAST(bought AS INTEGER) + 1] AS output_token
  FROM curve WHERE sold BETWEEN 0 AND n_coins - 1 AND bought BETWEEN 0 AND n_coins - 1
)
SELECT tx_hash, log_index, pool_address, protocol, input_token, output_token FROM curve_ok
