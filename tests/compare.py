"""Comparing a Spark result with a DuckDB result as multisets of rows, doubles within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("sensor_files", "raw_samples", "live_lines")


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(query)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """Comparable form: numbers as float, NaN as 'nan', timestamps as UTC microseconds, arrays as tuples."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, (float, Decimal, int)):
        f = float(v)
        return "nan" if math.isnan(f) else f + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def coarse(v, digits: int = 5):
    """Sort key that ignores differences below the tolerance."""
    if isinstance(v, float):
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, tuple):
        return ("t", tuple(coarse(x, digits) for x in v))
    return ("o", str(v))


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, query: str, rel: float = 1e-9) -> None:
    s_names = spark_df.columns
    s_rows = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    d_names, d_raw = duckdb_rows(tables_dir, query)
    d_rows = [tuple(norm(v) for v in r) for r in d_raw]
    assert s_names == d_names, (s_names, d_names)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows"
    s_sorted = sorted(s_rows, key=coarse)
    d_sorted = sorted(d_rows, key=coarse)
    for a, b in zip(s_sorted, d_sorted):
        assert close(a, b, rel), f"spark {a} != reference {b}"
