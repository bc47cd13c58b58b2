"""The view and the table function answer like the queries behind them."""

from duck_compare import normalise

from tidepool.plans import queries
from tidepool.plans.context import ChainData
from tidepool.plans.sql_names import register_names


def rows(df):
    return df.columns, normalise([tuple(r) for r in df.collect()])


def test_names_equal_their_queries(spark, sf001):
    data = ChainData(spark, sf001)
    register_names(data)
    assert rows(spark.sql("SELECT * FROM pool_features")) == rows(queries.pool_features_view(spark, sf001))
    pool = data.constants.oracle_pool.upper().replace("0X", "0x")
    got = rows(spark.sql(f"SELECT * FROM pool_feature_vector('{pool}')"))
    assert got == rows(queries.pool_feature_vector(spark, sf001)) and len(got[1]) == 1
    assert spark.sql("SELECT * FROM pool_feature_vector('0x0')").count() == 0
