-- The address list trimmed, lower-cased, without blank lines, once per value.
WITH addresses AS (
  SELECT DISTINCT lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS pool_address FROM address_lines
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
)
SELECT pool_address FROM addresses
