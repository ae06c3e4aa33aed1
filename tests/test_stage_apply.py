"""Staged changes applied by the generated statements give the same table as
Spark's own upsert and delete. The statements run in the in-process DuckDB
used for reference SQL; the rows are built here."""

from __future__ import annotations

import duckdb
from tidesync.sources.sinks import apply_stages_sql


def test_stage_statements_quote_column_names():
    con = duckdb.connect()
    for table in ("replica", "stage_rows"):
        con.execute(f'CREATE TABLE {table} ("order" INTEGER, "price.net" INTEGER)')
    con.execute('CREATE TABLE stage_keys ("order" INTEGER)')
    con.execute("INSERT INTO replica VALUES (1, 10), (2, 20)")
    con.execute("INSERT INTO stage_rows VALUES (1, 11), (3, 30)")
    con.execute("INSERT INTO stage_keys VALUES (2)")
    for sql in apply_stages_sql("replica", "stage_rows", "stage_keys", ["order"], ["order", "price.net"]):
        con.execute(sql)
    assert sorted(con.execute("SELECT * FROM replica").fetchall()) == [(1, 11), (3, 30)]
