"""Physical plans: pruning, pushdown and where Python runs."""

import re

from tidepool.plans import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_block_range_filter_reaches_the_scan(spark, sf01):
    from tidepool.operators import decode
    from tidepool.plans.context import ChainData
    df = decode.scan_logs(ChainData(spark, sf01).logs, 21_800_000, 21_900_000)
    text = plan(df)
    assert "PushedFilters" in text and "block_number" in text.split("PushedFilters")[1][:300]


def test_no_python_in_decoding_and_features(spark, sf01):
    for name in ("decode_swap_logs", "daily_pool_metrics", "feature_export", "pool_features_view", "routed_swap_extraction"):
        assert "ArrowEvalPython" not in plan(getattr(queries, name)(spark, sf01)), name
        assert "BatchEvalPython" not in plan(getattr(queries, name)(spark, sf01)), name


def test_metrics_scan_reads_only_needed_columns(spark, sf01):
    text = plan(queries.daily_pool_metrics(spark, sf01))
    schemas = [s.split("]")[0] for s in text.split("ReadSchema: struct<")[1:]]
    assert schemas and all("landed_at" not in s for s in schemas)


def _final_plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_export_and_routing_scan_the_logs_once(spark, sf01):
    from tidepool.plans.context import ChainData
    from tidepool.operators import decode, routing

    data = ChainData(spark, sf01)
    for df in (data.export,
               routing.routed_swaps(data.logs, data.constants, data.pool_contracts,
                                    decode.curve_coin_lists(data.table("pool_coins")))):
        final = _final_plan(df)
        assert len(re.findall(r"FileScan parquet .*logs\.parquet", final)) == 1


def test_swap_shuffle_does_not_carry_the_payload(spark, sf01):
    text = plan(queries.daily_pool_metrics(spark, sf01))
    block_shuffle = text.split("Exchange hashpartitioning(block_number")[1].split("\n")[1]
    assert "data#" not in block_shuffle
