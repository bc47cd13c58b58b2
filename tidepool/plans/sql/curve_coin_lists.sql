-- Each Curve-style pool's coin list: coin or else underlying coin per index, up to the first gap.
WITH probes AS (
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
)
SELECT pool_address, coins, n_coins FROM coin_lists
