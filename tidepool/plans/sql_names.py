"""Names for SQL users: the feature view, and a table function that looks up one pool in it."""

from __future__ import annotations

from tidepool.plans.context import ChainData

VECTOR = {"pool_address": "STRING", "tx_count": "BIGINT", "unique_users": "BIGINT", "tx_count_7d_avg": "DOUBLE",
          "tx_count_3d_avg": "DOUBLE", "tx_count_7d_std": "DOUBLE", "tx_count_cumulative": "BIGINT", "days_since_start": "INT",
          "tx_growth_rate": "DOUBLE", "fee_tier": "INT", "pool_type": "STRING"}


def register_names(data: ChainData) -> None:
    """Register ``pool_features`` and ``pool_feature_vector`` for ``spark.sql`` in this session.

    ``SELECT * FROM pool_features`` gives the relational feature view, a row per resolved pool-day.
    ``SELECT * FROM pool_feature_vector('0x...')`` gives the latest features of one pool, in any letter case, or no row.
    """
    data.features_view.createOrReplaceTempView("pool_features")
    columns = ", ".join(f"{name} {kind}" for name, kind in VECTOR.items())
    data.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION pool_feature_vector(pool STRING) RETURNS TABLE ({columns})
        RETURN SELECT newest.* FROM (
            SELECT max_by(struct({", ".join(VECTOR)}), date) AS newest FROM pool_features
            WHERE pool_address = lower(pool_feature_vector.pool) GROUP BY pool_address)""")
