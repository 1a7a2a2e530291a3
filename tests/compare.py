"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets of plain Python values: timestamps as UTC
microseconds, floats to six significant digits, nested values as tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("dump_pages", "raw_pages", "zwi_files", "wiki_target", "load_runs", "load_events", "load_logs", "bench_runs")
_EPOCH = dt.datetime(1970, 1, 1)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = v - _EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df) -> list[tuple]:
    return _sorted(df.collect())


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return _sorted(connect(tables_dir).execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca: dict[str, int] = {}
    cb: dict[str, int] = {}
    for r in a:
        ca[repr(r)] = ca.get(repr(r), 0) + 1
    for r in b:
        cb[repr(r)] = cb.get(repr(r), 0) + 1
    only_a = [k for k in ca if ca[k] != cb.get(k, 0)][:limit]
    only_b = [k for k in cb if cb[k] != ca.get(k, 0)][:limit]
    return f"{len(a)} vs {len(b)} rows\nspark only: {only_a}\nsql only: {only_b}"
