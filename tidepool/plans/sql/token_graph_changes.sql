-- Edges that each window's graph gains and loses from one head to the next, every graph built in full.
WITH parsed AS (
  SELECT source, line_no, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
  FROM routed_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), 'Transaction Hash')
), lines AS (
  SELECT source, line_no, lower(f[1]) AS tx_hash, lower(f[2]) AS pool_address, lower(f[3]) AS input_token,
         lower(f[4]) AS output_token,
         CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]{1,18}') THEN CAST(trim(f[5]) AS BIGINT) END AS block_number,
         CASE WHEN len(f) = 9 THEN f[6] ELSE 'Unknown' END AS protocol,
         CASE WHEN len(f) = 9 THEN f[7] ELSE '' END AS pool_id,
         CASE WHEN len(f) = 9 THEN lower(f[8]) ELSE '' END AS sender,
         CASE WHEN len(f) = 9 THEN f[9] ELSE '' END AS fee
  FROM parsed WHERE len(f) IN (5, 9)
),
frames AS (SELECT * FROM (VALUES ('1D', 7200), ('3D', 21600), ('1W', 50400), ('3W', 151200), ('1M', 302400)) t(timeframe, length)),
bounds AS (SELECT min(block_number) AS low, max(block_number) AS high FROM lines),
heads AS (SELECT high - 300 * k AS head, high FROM bounds, LATERAL (SELECT unnest(range(0, (high - low) // 300 + 1)) AS k)),
hops AS (
  SELECT block_number, lower(pool_address) AS contract, input_token, output_token, count(*) AS n
  FROM lines WHERE block_number IS NOT NULL GROUP BY ALL
), tagged AS (
  SELECT h.head, f.timeframe, l.contract, l.input_token, l.output_token, l.n
  FROM heads h CROSS JOIN frames f JOIN hops l ON l.block_number <= h.head AND l.block_number > h.head - f.length
), per_pool AS (SELECT head, timeframe, contract, sum(n) AS n FROM tagged GROUP BY ALL),
thresholds AS (SELECT head, timeframe, greatest(1, floor(sum(n) * 0.02)) AS min_txns FROM per_pool GROUP BY ALL),
qualifying AS (SELECT p.* FROM per_pool p JOIN thresholds t USING (head, timeframe) WHERE p.n >= t.min_txns),
edges AS (
  SELECT DISTINCT t.head, t.timeframe, least(t.input_token, t.output_token) AS node1,
         greatest(t.input_token, t.output_token) AS node2, t.contract
  FROM tagged t JOIN qualifying q USING (head, timeframe, contract)
  WHERE t.input_token <> '' AND t.output_token <> '' AND t.input_token <> t.output_token
)
SELECT head, timeframe, node1, node2, contract, 'added' AS change FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges p WHERE p.head = e.head - 300 AND p.timeframe = e.timeframe AND p.node1 = e.node1
                  AND p.node2 = e.node2 AND p.contract = e.contract)
UNION ALL
SELECT head + 300, timeframe, node1, node2, contract, 'removed' FROM edges e
WHERE head < (SELECT high FROM bounds)
  AND NOT EXISTS (SELECT 1 FROM edges p WHERE p.head = e.head + 300 AND p.timeframe = e.timeframe AND p.node1 = e.node1
                  AND p.node2 = e.node2 AND p.contract = e.contract)
