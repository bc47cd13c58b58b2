-- Every distinct log of the whole block range with its address lower-cased.
WITH base AS (SELECT DISTINCT block_number, log_index, tx_hash, lower(address) AS address, topics, data FROM logs)
SELECT block_number, log_index, tx_hash, address, topics, data FROM base
