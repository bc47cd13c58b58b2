-- Routed-swap window lines of nine or five fields parsed into typed rows.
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
)
SELECT * FROM lines
