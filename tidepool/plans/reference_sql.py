"""DuckDB reference SQL of the queries whose result SQL can state, one ``.sql`` file per query in ``sql/``.

The SQL reads the landed tables as views named after them. It is an independent statement of what each query
returns, used to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {name: load(name) for name in names()}
