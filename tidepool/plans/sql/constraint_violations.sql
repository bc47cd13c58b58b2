-- Violations of the stored tables' key, not-null, length, enumeration and foreign-key rules.
WITH v AS (
  SELECT 'stored_pools' AS table_name, 'duplicate_key' AS rule, pool_address AS row_key FROM stored_pools GROUP BY pool_address HAVING count(*) > 1
  UNION SELECT 'stored_pools', 'not_null', pool_address FROM stored_pools
    WHERE token0 IS NULL OR token1 IS NULL OR fee_tier IS NULL OR pool_type IS NULL
  UNION SELECT 'stored_pools', 'length', pool_address FROM stored_pools
    WHERE length(pool_address) > 42 OR length(token0) > 42 OR length(token1) > 42 OR length(token0_symbol) > 20 OR length(token1_symbol) > 20
  UNION SELECT 'stored_pools', 'enumeration', pool_address FROM stored_pools
    WHERE pool_type NOT IN ('eth_paired', 'stablecoin', 'other')
  UNION SELECT 'stored_daily_metrics', 'duplicate_key', pool_address || '|' || strftime(date, '%Y-%m-%d') FROM stored_daily_metrics
    GROUP BY pool_address, date HAVING count(*) > 1
  UNION SELECT 'stored_daily_metrics', 'not_null', coalesce(pool_address, '') || '|' || coalesce(strftime(date, '%Y-%m-%d'), '') FROM stored_daily_metrics
    WHERE pool_address IS NULL OR date IS NULL OR tx_count IS NULL OR unique_users IS NULL
  UNION SELECT 'stored_daily_metrics', 'foreign_key', coalesce(pool_address, '') || '|' || coalesce(strftime(date, '%Y-%m-%d'), '') FROM stored_daily_metrics
    WHERE pool_address NOT IN (SELECT pool_address FROM stored_pools)
)
SELECT table_name, rule, row_key FROM v
