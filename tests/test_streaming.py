"""Streaming jobs: restarts, replays and late rows, on change rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tidesync.plans.sync import TableRef
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.streaming import alerts, ingest
from tidesync.streaming.replica_stream import StreamTarget, apply_batch, current_replica, sync_stream

UTC = dt.timezone.utc
FEED = "id bigint, Number string, total decimal(14,2), tags array<string>, updated_at timestamp, landed_at timestamp, batch_id bigint"
REPLICA = "id bigint, number string, total decimal(12,2), tags string, legacy_code string, updated_at timestamp"


def t(m: int) -> dt.datetime:
    return dt.datetime(2026, 6, 15, 10, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=m)


def D(x: str) -> decimal.Decimal:
    return decimal.Decimal(x)


# Made-up change rows: a re-delivered image, a late older version, NULL id and
# NULL cursor rows, and a total too large for the replica type.
BATCHES = {
    1: [(1, "A", D("1.00"), ["x"], t(1), t(2), 1), (2, "B", D("2.00"), None, t(1), t(2), 1), (None, "Z", None, None, t(1), t(2), 1)],
    2: [(1, "A2", D("1.50"), [], t(5), t(6), 2), (1, "A2", D("1.50"), [], t(5), t(6), 2), (3, "C", D("99999999999.00"), None, t(5), t(6), 2)],
    3: [(1, "A-old", D("0.50"), None, t(3), t(9), 3), (2, "B2", None, ["y", "é"], t(8), t(9), 3), (4, "D", D("4.00"), None, None, t(9), 3)],
}


def land(spark, folder, batches):
    for b in batches:
        spark.createDataFrame(BATCHES[b], FEED).write.mode("append").parquet(f"{folder}/batch={b}")


def start_replica(spark):
    return spark.createDataFrame([(1, "A0", D("0.10"), None, "L1", t(0)), (9, "keep", None, None, "L9", None)], REPLICA)


def target(spark, work, name="s"):
    return StreamTarget(TableRef("billing", "public", "invoices"), ["id"], "updated_at", RunLog(spark, f"{work}/log"),
                        ReplicaStore(f"{work}/replicas"), f"{work}/ck", f"{work}/quarantine", name=name)


def feed_schema(spark):
    return spark.createDataFrame([], FEED).schema


def result(spark, tg, start):
    return {r["id"]: (r["number"], r["total"], r["tags"], r["legacy_code"]) for r in current_replica(spark, tg, start).collect()}


EXPECTED = {
    1: ("A2", D("1.50"), "[]", "L1"),
    2: ("B2", None, '["y","é"]', None),
    9: ("keep", None, None, "L9"),
}


def test_stream_restart_equals_one_run(spark, scratch):
    start = start_replica(spark)
    landing = f"{scratch}/landing"
    land(spark, landing, [1, 2])
    tg = target(spark, scratch)
    sync_stream(spark, landing, feed_schema(spark), start, tg, max_files_per_trigger=1).awaitTermination()
    land(spark, landing, [3])
    sync_stream(spark, landing, feed_schema(spark), start, tg, max_files_per_trigger=1).awaitTermination()
    assert result(spark, tg, start) == EXPECTED
    runs = tg.runlog.read().collect()
    assert len({r["run_id"] for r in runs}) == len(runs)
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == 3  # NULL id, a total too large, NULL cursor

    other = f"{scratch}/one"
    land(spark, f"{other}/landing", [1, 2, 3])
    tg2 = target(spark, other)
    sync_stream(spark, f"{other}/landing", feed_schema(spark), start, tg2).awaitTermination()
    assert result(spark, tg2, start) == EXPECTED


def test_replayed_batch_is_skipped(spark, scratch):
    start = start_replica(spark)
    tg = target(spark, scratch)
    batch = spark.createDataFrame(BATCHES[1], FEED)
    first = apply_batch(spark, batch, 0, tg, start)
    again = apply_batch(spark, batch, 0, tg, start)
    assert first is not None and again is None
    assert tg.runlog.read().count() == 1


def test_empty_batch_writes_no_version(spark, scratch):
    start = start_replica(spark)
    tg = target(spark, scratch)
    apply_batch(spark, spark.createDataFrame(BATCHES[1], FEED), 0, tg, start)
    empty = apply_batch(spark, spark.createDataFrame([], FEED), 1, tg, start)
    assert empty is None
    rows = {r["run_id"]: r["location"] for r in tg.runlog.read().collect()}
    assert rows[tg.run_id(1)] is None and rows[tg.run_id(0)] is not None
    assert result(spark, tg, start)[2][0] == "B"


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [1, 2])
    args = (f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/ck")
    ingest.ingest_changes(spark, landing, feed_schema(spark), *args, max_files_per_trigger=1).awaitTermination()
    land(spark, landing, [3])
    ingest.ingest_changes(spark, landing, feed_schema(spark), *args).awaitTermination()
    clean = spark.read.parquet(f"{scratch}/clean")
    # Images: 1/A, 2/B, 1/A2 (delivered twice, kept once), 3/C, 1/A-old, 2/B2.
    assert clean.count() == 6
    assert clean.where(F.col("id") == 1).count() == 3


def test_alerts_count_late_rows(spark, scratch):
    schema = "seq bigint, source_alias string, source_schema string, source_table string, status string, started_at timestamp"
    landing = f"{scratch}/runs"
    first = [(1, "a", "s", "t1", "error", t(1)), (2, "a", "s", "t2", "error", t(2)), (3, "a", "s", "t1", "ok", t(3))]
    late = [(4, "a", "s", "t1", "error", t(4)), (4, "a", "s", "t1", "error", t(4)), (5, "b", "s", "t", "error", t(200))]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    runs_schema = spark.createDataFrame([], schema).schema
    alerts.run_alerts(spark, landing, runs_schema, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    assert alerts.read_alerts(spark, f"{scratch}/alerts").count() == 0
    spark.createDataFrame(late, schema).write.mode("append").parquet(landing)
    alerts.run_alerts(spark, landing, runs_schema, f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    got = [(r["source_alias"], r["errors"], r["tables"]) for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()]
    assert got == [("a", 3, 2)]
