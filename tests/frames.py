"""Helpers for comparing a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from maitred.schema import SCHEMAS


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the tables in ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if not Path(f"{root}/{name}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable plain values."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """A short description of how two normalized row lists differ."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
