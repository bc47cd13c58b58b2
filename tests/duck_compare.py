"""Comparison of a query's rows with reference SQL that DuckDB runs over the same tables."""

import datetime
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from tidepool.sources.tables import CHAIN_TABLES


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CHAIN_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    return v


def assert_same(df, sql: str, root: str):
    cur = duck_over(root).execute(sql)
    cols = [d[0] for d in cur.description]
    assert list(df.columns) == cols, (list(df.columns), cols)
    expected = normalise(cur.fetchall())
    got = normalise([tuple(r) for r in df.collect()])
    assert len(got) == len(expected), (len(got), len(expected))
    mismatch = [(i, cols[j], a, b) for i, (g, e) in enumerate(zip(got, expected))
                for j, (a, b) in enumerate(zip(g, e)) if not _equal(a, b)]
    assert not mismatch, mismatch[:10]


def _equal(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b
