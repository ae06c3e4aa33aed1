"""Sync jobs end to end on small source tables built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidesync.operators import history as h
from tidesync.plans import sync as jobs
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import Catalog

UTC = dt.timezone.utc
REF = jobs.TableRef("db1", "esquema1", "clientes")
SCHEMA = "id int, Nombre string, Updated_At timestamp"


def t(h_: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1, h_, 0, 0, tzinfo=UTC)


@pytest.fixture()
def env(spark, scratch):
    return RunLog(spark, f"{scratch}/log"), ReplicaStore(f"{scratch}/replicas"), scratch


def run(spark, env, rows, current, schema=SCHEMA, key=("id",), run_id="r"):
    log, store, scratch = env
    src = spark.createDataFrame(rows, schema)
    return jobs.sync_incremental(spark, src, REF, list(key), "Updated_At", current, log, store, run_id,
                                 synced_at=t(23), stage_root=f"{scratch}/stage-{run_id}")


def replica(spark, result):
    return {r["id"]: r for r in spark.read.parquet(result.location).collect()}


def test_first_load_of_empty_table_creates_replica(spark, env):
    res = run(spark, env, [], None)
    assert res.status == "ok"
    df = spark.read.parquet(res.location)
    assert df.count() == 0
    assert df.columns == ["id", "nombre", "updated_at", "_etl_synced_at", "_etl_source_alias",
                          "_etl_source_schema", "_etl_source_table"]
    assert res.log_row["last_value"] is None and res.log_row["rows_loaded"] == 0


def test_incremental_lifecycle(spark, env):
    first = run(spark, env, [(1, "ana", t(1)), (2, "bo", t(2)), (3, "cy", None)], None, run_id="a")
    cur = spark.read.parquet(first.location)
    rows = [(1, None, t(5)), (2, "bo2", t(2)), (4, "di", t(6)), (5, "late", t(0))]
    second = run(spark, env, rows, cur, run_id="b")
    got = replica(spark, second)
    assert sorted(got) == [1, 2, 4]
    assert got[1]["nombre"] is None  # NULL overwrites
    assert got[2]["nombre"] == "bo"  # a row tying the watermark is not loaded
    assert second.log_row["rows_loaded"] == 2 and second.log_row["rows_deleted"] == 1
    assert second.log_row["last_value"] == "2026-06-01 06:00:00"


def test_new_column_is_null_on_old_rows(spark, env):
    first = run(spark, env, [(1, "ana", t(1)), (2, "bo", t(1))], None, run_id="a")
    cur = spark.read.parquet(first.location)
    schema = SCHEMA + ", Email string"
    second = run(spark, env, [(1, "ana", t(1), None), (2, "bo", t(3), "b@example.test")], cur, schema=schema, run_id="b")
    df = spark.read.parquet(second.location)
    assert df.columns[-1] == "email"
    got = {r["id"]: r["email"] for r in df.collect()}
    assert got == {1: None, 2: "b@example.test"}


def test_nothing_to_apply_writes_no_version(spark, env):
    log, _, _ = env
    first = run(spark, env, [(1, "ana", t(1))], None, run_id="a")
    cur = spark.read.parquet(first.location)
    idle = run(spark, env, [(1, "ana", t(1))], cur, run_id="b")
    assert idle.status == "ok" and idle.location is None
    assert idle.log_row["last_value"] == "2026-06-01 01:00:00"
    state = h.fold_state(log.read()).collect()[0]
    assert state["location"] == first.location


def test_repeated_key_fails_and_keeps_watermark(spark, env):
    log, _, _ = env
    first = run(spark, env, [(1, "ana", t(1))], None, run_id="a")
    cur = spark.read.parquet(first.location)
    bad = run(spark, env, [(1, "x", t(2)), (1, "y", t(3))], cur, run_id="b")
    assert bad.status == "error" and bad.log_row["rows_loaded"] == 0
    state = {r["source_table"]: r for r in h.fold_state(log.read()).collect()}["clientes"]
    assert state["last_value"] == "2026-06-01 01:00:00"
    assert state["location"] == first.location
    assert state["last_status"] == "error"


def test_crash_before_log_append_keeps_old_version(spark, env):
    log, store, _ = env
    first = run(spark, env, [(1, "ana", t(1))], None, run_id="a")
    # A version written without its log row (a crash before publishing) is never current.
    store.write_version(spark.createDataFrame([(9,)], "id int"), REF.target_table)
    state = h.fold_state(log.read()).collect()[0]
    assert state["location"] == first.location
    cur = spark.read.parquet(state["location"])
    rerun = run(spark, env, [(1, "ana", t(1)), (2, "bo", t(2))], cur, run_id="b")
    assert sorted(replica(spark, rerun)) == [1, 2]


def test_watermark_from_another_cursor_is_not_used(spark, env):
    log, _, _ = env
    first = run(spark, env, [(1, "ana", t(1))], None, run_id="a")
    # The table switched cursor once; that run stored a watermark from another column.
    log.append([{"run_id": "other", "source_alias": "db1", "source_schema": "esquema1", "source_table": "clientes",
                 "target_table": REF.target_table, "mode": "incremental", "incremental_column": "id",
                 "last_value": "999", "last_value_column": "id", "started_at": t(2), "finished_at": t(2),
                 "status": "ok", "rows_loaded": 0, "rows_deleted": 0}])
    cur = spark.read.parquet(first.location)
    second = run(spark, env, [(1, "ana", t(1)), (2, "bo", t(2))], cur, run_id="b")
    assert second.log_row["rows_loaded"] == 1  # filtered by the updated_at watermark only


def test_full_refresh_keeps_duplicates_and_dropped_columns(spark, env):
    log, store, _ = env
    ref = jobs.TableRef("db1", "esquema3", "configuracion")
    old = spark.createDataFrame([("a", "1", "gone")], "clave string, valor string, legacy string")
    src = spark.createDataFrame([("a", "2"), ("a", "2"), ("b", None)], "Clave string, Valor string")
    res = jobs.sync_full_refresh(spark, src, ref, old, log, store, "r", synced_at=t(23))
    assert res.status == "ok" and res.log_row["rows_loaded"] == 3 and res.log_row["last_value"] is None
    df = spark.read.parquet(res.location)
    assert df.columns[:3] == ["clave", "valor", "legacy"]
    assert df.where(F.col("legacy").isNotNull()).count() == 0
    assert df.count() == 3


def test_sync_sources_isolates_failures(spark, env):
    log, store, _ = env
    config = spark.createDataFrame([("DB1", ["esquema1"], True)], "source_alias string, schemas array<string>, active boolean")
    tables = spark.createDataFrame(
        [("db1", "esquema1", "clientes", "BASE TABLE"), ("db1", "esquema1", "missing", "BASE TABLE"),
         ("db1", "esquema1", "nocursor", "BASE TABLE")],
        "source_alias string, table_schema string, table_name string, table_type string",
    )
    columns = spark.createDataFrame(
        [("db1", "esquema1", "clientes", "id", 1, "integer", "NO"),
         ("db1", "esquema1", "clientes", "Updated_At", 2, "timestamp", "YES"),
         ("db1", "esquema1", "missing", "id", 1, "integer", "NO"),
         ("db1", "esquema1", "nocursor", "k", 1, "text", "NO")],
        "source_alias string, table_schema string, table_name string, column_name string, ordinal_position int, "
        "data_type string, is_nullable string",
    )
    constraints = spark.createDataFrame(
        [("db1", "esquema1", "clientes", "pk", "PRIMARY KEY")],
        "source_alias string, table_schema string, table_name string, constraint_name string, constraint_type string",
    )
    key_columns = spark.createDataFrame(
        [("db1", "esquema1", "clientes", "pk", "id", 1)],
        "source_alias string, table_schema string, table_name string, constraint_name string, column_name string, ordinal_position int",
    )
    sources = {
        "clientes": spark.createDataFrame([(1, "ana", t(1))], SCHEMA),
        "nocursor": spark.createDataFrame([("x",)], "k string"),
    }

    def read_source(ref):
        return sources[ref.source_table]

    results = jobs.sync_sources(spark, Catalog(config, tables, columns, constraints, key_columns), read_source,
                                log, store, "scheduled__x", synced_at=t(23), fallback=False)
    status = {r.table.source_table: r.status for r in results}
    assert status == {"clientes": "ok", "missing": "error", "nocursor": "error"}
    logged = log.read().where(F.col("run_id") == "scheduled__x").count()
    assert logged == 3


def test_dotted_column_names_survive_a_sync(spark, env):
    schema = "id int, `Price.Net` decimal(10,2), Updated_At timestamp"
    first = run(spark, env, [(1, None, t(1))], None, schema=schema, run_id="a")
    assert first.status == "ok", first.log_row["error_message"]
    cur = spark.read.parquet(first.location)
    second = run(spark, env, [(1, decimal.Decimal("2.00"), t(2)), (2, decimal.Decimal("3.00"), t(3))], cur,
                 schema=schema, run_id="b")
    assert second.status == "ok", second.log_row["error_message"]
    got = {r["id"]: r["price.net"] for r in spark.read.parquet(second.location).collect()}
    assert {k: (None if v is None else int(v)) for k, v in got.items()} == {1: 2, 2: 3}


def test_capped_sync_matches_uncapped(spark, env):
    log, store, scratch = env
    rows = [(1, "ana", t(1)), (2, "bo", t(2)), (3, "cy", None)]
    src = spark.createDataFrame(rows, SCHEMA)
    capped = jobs.sync_incremental(spark, src, REF, ["id"], "Updated_At", None, log, store, "c",
                                   synced_at=t(23), stage_root=f"{scratch}/stage-c", cap_cursor=True)
    assert capped.status == "ok" and capped.log_row["last_value"] == "2026-06-01 02:00:00"
    assert sorted(replica(spark, capped)) == [1, 2, 3]
