-- Factory pool-creation events in the four-topic or the one-topic, five-word layout.
WITH consts AS (
  SELECT lower(trim(list_name)) AS list_name, lower(trim(value)) AS value, label FROM chain_constants
),
created AS (
  SELECT DISTINCT tx_hash, log_index, block_number, topics, data FROM logs
  WHERE lower(address) = (SELECT value FROM consts WHERE list_name = 'factory')
    AND lower(topics[1]) = (SELECT value FROM consts WHERE list_name = 'topic' AND label = 'pool_created')
), shaped AS (
  SELECT *, len(topics) = 4 AND regexp_full_match(data, '0x[0-9a-fA-F]{128}') AS a,
            len(topics) = 1 AND regexp_full_match(data, '0x[0-9a-fA-F]{320}') AS b
  FROM created
)
SELECT tx_hash, log_index, block_number,
       CASE WHEN a THEN '0x' || lower(right(topics[2], 40)) ELSE '0x' || right(lower(substr(data, 3, 64)), 40) END AS token0,
       CASE WHEN a THEN '0x' || lower(right(topics[3], 40)) ELSE '0x' || right(lower(substr(data, 67, 64)), 40) END AS token1,
       CASE WHEN a THEN CAST(CASE WHEN (CASE WHEN left(lower(substr(topics[4], 3, 64)), 48) = repeat('0', 48) AND substr(lower(substr(topics[4], 3, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(topics[4], 3, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(topics[4], 3, 64)), 48) = repeat('f', 48) AND substr(lower(substr(topics[4], 3, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(topics[4], 3, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN left(lower(substr(topics[4], 3, 64)), 48) = repeat('0', 48) AND substr(lower(substr(topics[4], 3, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(topics[4], 3, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(topics[4], 3, 64)), 48) = repeat('f', 48) AND substr(lower(substr(topics[4], 3, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(topics[4], 3, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) END AS INTEGER) ELSE CAST(CASE WHEN (CASE WHEN left(lower(substr(data, 131, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 131, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN left(lower(substr(data, 131, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 131, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 131, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 131, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) END AS INTEGER) END AS fee,
       CASE WHEN a THEN CAST(CASE WHEN (CASE WHEN left(lower(substr(data, 3, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 3, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN left(lower(substr(data, 3, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 3, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 3, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 3, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) END AS INTEGER) ELSE CAST(CASE WHEN (CASE WHEN left(lower(substr(data, 195, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 195, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 195, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 195, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 195, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 195, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) BETWEEN -2147483648 AND 2147483647 THEN (CASE WHEN left(lower(substr(data, 195, 64)), 48) = repeat('0', 48) AND substr(lower(substr(data, 195, 64)), 49, 1) < '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 195, 64)), 16) AS UBIGINT) AS HUGEINT)
              WHEN left(lower(substr(data, 195, 64)), 48) = repeat('f', 48) AND substr(lower(substr(data, 195, 64)), 49, 1) >= '8'
                THEN CAST(CAST('0x' || right(lower(substr(data, 195, 64)), 16) AS UBIGINT) AS HUGEINT) - 18446744073709551616 END) END AS INTEGER) END AS tick_spacing,
       CASE WHEN a THEN '0x' || right(lower(substr(data, 67, 64)), 40) ELSE '0x' || right(lower(substr(data, 259, 64)), 40) END AS pool_address
FROM shaped WHERE a OR b
