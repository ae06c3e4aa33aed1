"""The job that syncs all tables in one pass, on small tables built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidesync.operators import history as h
from tidesync.plans import many_tables
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import Catalog

RUN_TIME = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
ROWS = "source_alias string, table_schema string, table_name string, row_values array<struct<column_name:string,value:string>>"
TABLE = ["source_alias", "table_schema", "table_name"]


def catalog(spark, tables: dict[str, tuple[dict[str, str], str | None]]) -> Catalog:
    """Tables of one source, each with its columns and types and its primary key."""
    one = lambda rows, schema: spark.createDataFrame(rows, "source_alias string, table_schema string, table_name string, " + schema)
    at = lambda name: ("db", "s", name)
    columns = [(*at(t), c, i, kind, "NO") for t, (cols, _) in tables.items() for i, (c, kind) in enumerate(cols.items(), 1)]
    keys = [(*at(t), "pk", key) for t, (_, key) in tables.items() if key]
    return Catalog(
        config=spark.createDataFrame([("DB", ["s"], True)], "source_alias string, schemas array<string>, active boolean"),
        tables=one([(*at(t), "BASE TABLE") for t in tables], "table_type string"),
        columns=one(columns, "column_name string, ordinal_position int, data_type string, is_nullable string"),
        constraints=one([(*k[:4], "PRIMARY KEY") for k in keys], "constraint_name string, constraint_type string"),
        key_columns=one([(*k, 1) for k in keys], "constraint_name string, column_name string, ordinal_position int"),
    )


def rows(spark, tables: dict[str, list[dict[str, str | None]]]):
    return spark.createDataFrame([("db", "s", t, list(r.items())) for t, found in tables.items() for r in found], ROWS)


@pytest.fixture()
def run(spark, scratch):
    log, store = RunLog(spark, f"{scratch}/log"), ReplicaStore(f"{scratch}/replicas")

    def sync(tables, source, replica, run_id="r"):
        plan = many_tables.plan_run(catalog(spark, tables), log.read())
        old = rows(spark, replica).withColumn("synced_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp"))
        return {r["source_table"]: r for r in many_tables.sync_tables(spark, plan, rows(spark, source), old, log, store, run_id, RUN_TIME).collect()}

    return sync, log


def held(spark, row) -> list[dict]:
    return sorted((dict(r["row_values"]) for r in many_tables.read_replica_rows(spark, row["location"]).collect()), key=repr)


COUNTED = ({"ID": "integer", "name": "text"}, "ID")


def test_upserts_deletes_and_new_columns(spark, run):
    sync, log = run
    tables = {"t": COUNTED}
    first = sync(tables, {"t": [{"ID": "9", "name": "a"}, {"ID": "8", "name": "b"}]}, {"t": []})["t"]
    assert (first["status"], first["mode"], first["last_value"], first["rows_loaded"]) == ("ok", "incremental", "9", 2)
    replica = [{"id": "9", "old": "kept"}, {"id": "8", "old": "gone"}]
    second = sync(tables, {"t": [{"ID": "9", "name": "unseen"}, {"ID": "10", "name": "new"}]}, {"t": replica}, "r2")["t"]
    assert (second["last_value"], second["rows_loaded"], second["rows_deleted"]) == ("10", 1, 1)
    assert held(spark, second) == [{"id": "10", "old": None, "name": "new"}, {"id": "9", "old": "kept", "name": None}]
    assert h.fold_state(log.read()).first()["last_value"] == "10"


def test_a_failed_table_stops_no_other(spark, run):
    sync, _ = run
    tables = {"twice": COUNTED, "nokey": COUNTED, "good": COUNTED, "plain": ({"k": "text"}, None), "Case": ({"a": "text", "A": "text"}, None)}
    same = [{"ID": "1", "name": "a"}, {"ID": "1", "name": "b"}]
    source = {"twice": same, "nokey": [{"ID": None, "name": "a"}], "good": same[:1], "plain": [{"k": "x"}] * 2, "Case": [{"a": "1", "A": "2"}]}
    found = sync(tables, source, {"twice": [{"id": "5", "name": "stays"}]})
    assert {t: r["status"] for t, r in found.items()} == {"twice": "error", "nokey": "error", "good": "ok", "plain": "ok", "Case": "error"}
    assert all(r["location"] is None and r["rows_loaded"] == r["rows_deleted"] == 0 and r["last_value"] is None for r in found.values() if r["status"] == "error")
    assert held(spark, found["plain"]) == [{"k": "x"}] * 2 and found["plain"]["mode"] == "full_refresh"


def test_a_table_without_changes_keeps_its_version_and_an_emptied_one_is_empty(spark, run):
    sync, log = run
    tables = {"same": COUNTED, "emptied": COUNTED}
    old = {"id": "3", "name": "a"}
    sync(tables, {"same": [{"ID": "3", "name": "a"}], "emptied": [{"ID": "3", "name": "a"}]}, {})
    found = sync(tables, {"same": [{"ID": "3", "name": "a"}]}, {"same": [old], "emptied": [old]}, "r2")
    assert found["same"]["location"] is None and found["same"]["last_value"] == "3"
    assert found["emptied"]["rows_deleted"] == 1 and held(spark, found["emptied"]) == []
    assert log.read().groupBy("seq").count().where("count > 1").count() == 0


def test_the_stage_is_removed(spark, run):
    sync, _ = run
    before = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    stages = lambda: {x for x in os.listdir(f"{before}/tidesync") if x.startswith("stage-")} if os.path.isdir(f"{before}/tidesync") else set()
    old = stages()
    sync({"t": COUNTED}, {"t": [{"ID": "1", "name": "a"}]}, {})
    assert stages() == old


def test_workers_stay_near_their_share(spark):
    """However tables are divided, no worker has more than its share plus the longest table."""
    seconds = {f"t{i}": (i * 37) % 50 for i in range(40)}
    start = RUN_TIME
    runs = [(i, "db", "s", t, "ok", start, start + dt.timedelta(seconds=n)) for i, (t, n) in enumerate(seconds.items())]
    log = spark.createDataFrame(runs, "seq long, source_alias string, source_schema string, source_table string, status string, started_at timestamp, finished_at timestamp")
    manifest = spark.createDataFrame([("db", "s", t) for t in [*seconds, "never"]] + [("other", "s", "t1")], "source_alias string, table_schema string, table_name string")
    found = h.plan_parallel_sync(manifest, log, 4).collect()
    of = {w: sum(r["expected_seconds"] for r in found if r["worker"] == w and r["source_alias"] == "db") for w in (1, 2, 3, 4)}
    assert len(found) == 42 and sum(of.values()) == sum(seconds.values())
    assert max(of.values()) <= sum(seconds.values()) / 4 + max(seconds.values())
