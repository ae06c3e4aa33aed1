"""Range predicates for parallel source reads cover every row exactly once.

The predicates are evaluated in the in-process DuckDB used for reference SQL,
over rows built here (integers, timestamps and text with a quote)."""

from __future__ import annotations

import datetime as dt

import duckdb

from tidesync.sources.jdbc import range_predicates_sql


def covered_once(rows, sqltype, bounds):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t (c {sqltype})")
    con.executemany("INSERT INTO t VALUES (?)", [(r,) for r in rows])
    hits = []
    for pred in range_predicates_sql("c", bounds):
        hits += [r[0] for r in con.execute(f"SELECT c FROM t WHERE {pred}").fetchall()]
    return sorted(hits, key=repr) == sorted(rows, key=repr)


def test_integer_ranges():
    assert covered_once([1, 5, 9, 10, None, -3], "BIGINT", [(0, None, 5), (1, 5, 10), (2, 10, None)])


def test_timestamp_ranges():
    t0 = dt.datetime(2026, 6, 1, 0, 0, 0)
    rows = [t0, t0 + dt.timedelta(microseconds=1), t0 + dt.timedelta(days=1), None]
    cut = dt.datetime(2026, 6, 1, 0, 0, 0, 1, tzinfo=dt.timezone.utc)
    assert covered_once(rows, "TIMESTAMP", [(0, None, cut), (1, cut, None)])


def test_text_ranges_with_quotes():
    rows = ["a", "o'b", "o'c", "z"]
    assert covered_once(rows, "VARCHAR", [(0, None, "o'c"), (1, "o'c", None)])
