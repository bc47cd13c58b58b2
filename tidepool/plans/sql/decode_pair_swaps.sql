-- Input and output token of Uniswap V2 and V3 swap logs of known pools, by trade direction.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
pair_logs AS (
  SELECT DISTINCT tx_hash, log_index, block_number, lower(address) AS pool_address, lower(topics[1]) AS topic, data
  FROM logs WHERE lower(topics[1]) IN ((SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap'), (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v2_swap'))
), pair AS (
  SELECT l.tx_hash, l.log_index, l.block_number, l.pool_address,
         CASE WHEN l.topic = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap') THEN 'Uniswap V3' ELSE 'Uniswap V2' END AS protocol,
         CASE WHEN CASE WHEN l.topic = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap')
                        THEN NOT (substr(lower(substr(l.data, 3, 64)), 1, 1) >= '8') AND NOT (regexp_full_match(lower(substr(l.data, 3, 64)), '0+'))
                        ELSE regexp_full_match(lower(substr(l.data, 131, 64)), '0+') END
              THEN p.token0 ELSE p.token1 END AS input_token,
         CASE WHEN CASE WHEN l.topic = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'v3_swap')
                        THEN NOT (substr(lower(substr(l.data, 3, 64)), 1, 1) >= '8') AND NOT (regexp_full_match(lower(substr(l.data, 3, 64)), '0+'))
                        ELSE regexp_full_match(lower(substr(l.data, 131, 64)), '0+') END
              THEN p.token1 ELSE p.token0 END AS output_token,
         CASE WHEN regexp_full_match(l.data, '0x([0-9a-fA-F]{64})*') THEN (length(l.data) - 2) // 64 END AS n_words
  FROM pair_logs l JOIN (SELECT DISTINCT lower(pool_address) AS pool_address, lower(token0) AS token0,
                                lower(token1) AS token1 FROM pool_contracts) p USING (pool_address)
), pair_ok AS (
  SELECT * FROM pair
  WHERE CASE WHEN protocol = 'Uniswap V3' THEN n_words = 5 ELSE n_words = 4 END
)
SELECT tx_hash, log_index, pool_address, protocol, input_token, output_token FROM pair_ok
