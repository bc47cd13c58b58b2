"""Landing raw logs in the layout the decoders scan fastest.

Event signatures live in an array column, and Parquet cannot filter on array elements, so a scan of ``logs`` reads
every row to find one event type. Landed logs get a lower-cased ``topic0`` column, are partitioned into folders of
7,200 blocks (about a day, so block ranges prune folders), and are sorted by ``topic0`` within each file so row-group
statistics skip the row groups of other events. :class:`tidepool.plans.context.ChainData` reads either layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.decode import LANDING_BUCKET


def land_logs(logs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``logs`` with ``topic0`` and ``block_bucket`` columns, partitioned by bucket, sorted by signature."""
    out = (logs.withColumn("topic0", F.lower(F.get(F.col("topics"), 0)))
           .withColumn("block_bucket", F.floor(F.col("block_number") / LANDING_BUCKET)))
    (out.sortWithinPartitions("block_bucket", "topic0", "block_number")
     .write.mode(mode).partitionBy("block_bucket").parquet(path))
