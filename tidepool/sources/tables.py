"""The landed input tables and the chain constants the jobs read.

Tables live as Parquet under one root folder, ``{root}/{name}.parquet``. Readers name only the columns a job needs, so
Catalyst prunes the scan; filters written against plain columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHAIN_TABLES = (
    "logs", "blocks", "tokens", "pool_contracts", "pool_coins", "pool_snapshots", "chain_constants",
    "address_lines", "routed_lines", "stored_pools", "stored_daily_metrics",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class ChainConstants:
    """The hard-coded lists of the chain: WETH, stablecoins, routers, factory, topics, oracle and seed pools.

    All addresses and topics are lower-cased. The lists are tiny configuration, so they are held on the driver and
    used as literals, which lets Catalyst fold them into filters.
    """

    weth: str
    stablecoins: tuple[str, ...]
    stable_symbols: dict[str, str]
    routers: tuple[str, ...]
    v4_pool_manager: str | None
    factory: str | None
    topics: dict[str, str]
    oracle_pool: str | None
    seed_pools: tuple[str, ...]
    extra: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def topic(self, label: str) -> str:
        return self.topics[label]


def load_constants(constants: DataFrame) -> ChainConstants:
    """Read the constants table (``list_name``, ``value``, ``label``) into a :class:`ChainConstants`."""
    rows = (constants.select(F.lower(F.trim("list_name")).alias("list_name"),
                             F.lower(F.trim("value")).alias("value"), F.col("label"))
            .distinct().collect())
    lists: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append((r["value"], r["label"]))

    def values(name: str) -> tuple[str, ...]:
        return tuple(sorted({v for v, _ in lists.get(name, [])}))

    def single(name: str) -> str | None:
        found = values(name)
        return found[0] if found else None

    return ChainConstants(
        weth=single("weth") or "",
        stablecoins=values("stablecoin"),
        stable_symbols={v: label for v, label in lists.get("stablecoin", [])},
        routers=values("router"),
        v4_pool_manager=single("v4_pool_manager"),
        factory=single("factory"),
        topics={label: v for v, label in lists.get("topic", [])},
        oracle_pool=single("oracle_pool"),
        seed_pools=values("seed_pool"),
        extra={k: values(k) for k in lists},
    )


_CONSTANTS_CACHE: dict[tuple[str, str], ChainConstants] = {}


def read_constants(spark: SparkSession, root: str) -> ChainConstants:
    """The constants of a table root, read once per application (they are fixed configuration)."""
    key = (spark.sparkContext.applicationId, table_path(root, "chain_constants"))
    if key not in _CONSTANTS_CACHE:
        _CONSTANTS_CACHE[key] = load_constants(read_table(spark, root, "chain_constants"))
    return _CONSTANTS_CACHE[key]
