"""Spark jobs for decentralized-exchange liquidity-pool analytics.

The package turns landed chain logs into decoded swaps, per-pool daily activity, rolling feature tables, training sets,
growth forecasts, pool valuations and token graphs. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.

Layout:

* ``tidepool.sources``   -- reading the landed tables and text files, writing CSV, partitions and snapshots
* ``tidepool.functions`` -- column expressions: hex words, 256-bit integers, UTC dates, label bins, word lists
* ``tidepool.operators`` -- the relational operators, one module per family
* ``tidepool.plans``     -- end-to-end jobs and the named queries over a folder of tables
* ``tidepool.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
