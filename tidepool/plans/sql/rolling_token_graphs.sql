-- Token graph edges per trailing window with a threshold of two percent of the window's rows.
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
tagged AS (
  SELECT f.timeframe, l.* FROM lines l CROSS JOIN frames f
  WHERE l.block_number IS NOT NULL
    AND l.block_number > (SELECT max(block_number) FROM lines) - f.length
),
per_pool AS (SELECT timeframe, lower(pool_address) AS contract, count(*) AS n FROM tagged GROUP BY 1, 2),
thresholds AS (SELECT timeframe, greatest(1, floor(sum(n) * 0.02)) AS min_txns FROM per_pool GROUP BY timeframe),
qualifying AS (SELECT p.timeframe, p.contract FROM per_pool p JOIN thresholds t USING (timeframe) WHERE p.n >= t.min_txns)
SELECT DISTINCT t.timeframe, least(t.input_token, t.output_token) AS node1, greatest(t.input_token, t.output_token) AS node2,
       lower(t.pool_address) AS contract, 'UNKNOWN' AS label
FROM tagged t JOIN qualifying q ON q.timeframe = t.timeframe AND q.contract = lower(t.pool_address)
WHERE t.input_token IS NOT NULL AND t.input_token <> '' AND t.output_token IS NOT NULL AND t.output_token <> ''
  AND t.input_token <> t.output_token
