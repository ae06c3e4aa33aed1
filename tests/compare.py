"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "source_config", "src_tables", "src_columns", "src_constraints", "src_key_columns",
    "invoices", "invoices_replica", "invoice_changes", "app_settings", "sync_runs",
    "source_rows", "replica_rows", "src_tables_later", "src_columns_later",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each stored table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(canon(x) for x in r) for r in cur.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.3g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_result, duck_result, ordered: bool = False) -> None:
    s_names, s_rows = spark_result
    d_names, d_rows = duck_result
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    if not ordered:
        s_rows = sorted(s_rows, key=lambda r: repr(_coarse(r)))
        d_rows = sorted(d_rows, key=lambda r: repr(_coarse(r)))
    if len(s_rows) != len(d_rows) or not all(_close(a, b) for a, b in zip(s_rows, d_rows)):
        s_set, d_set = set(map(repr, s_rows)), set(map(repr, d_rows))
        only_s = [r for r in s_rows if repr(r) not in d_set][:5]
        only_d = [r for r in d_rows if repr(r) not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
