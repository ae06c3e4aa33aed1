"""A replica that a sync and a stream update side by side, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidesync.plans.shared_sync import stream_shared, sync_shared
from tidesync.sources.runlog import RunLog
from tidesync.sources.shared_replica import SharedReplica
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import TableRef
from tidesync.streaming.replica_stream import StreamTarget

REF = TableRef("db", "s", "t")
SOURCE = "id bigint, name string, updated_at timestamp"
FEED = f"{SOURCE}, landed_at timestamp, batch_id bigint"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1, 10, minute, tzinfo=dt.timezone.utc)


@pytest.fixture()
def replica(spark, scratch):
    shared = SharedReplica(spark, f"{scratch}/shared", ["id"], "updated_at")
    start = [(i, f"old {i}", f"code {i}", at(0)) for i in range(40)]
    shared.create(spark.createDataFrame(start, "id bigint, name string, legacy string, updated_at timestamp"), parts=8)
    return shared


def sync(spark, scratch, replica, rows, run_id="sync"):
    source = spark.createDataFrame(rows, SOURCE)
    return sync_shared(spark, source, REF, "updated_at", replica, RunLog(spark, f"{scratch}/log"), run_id, "2026-06-01 10:00:00", at(30))


def stream(spark, scratch, replica, batch, rows, fold_after=50):
    """Land one batch of changes and apply it."""
    spark.createDataFrame([(*r, batch) for r in rows], FEED).coalesce(1).write.parquet(f"{scratch}/landing/batch={batch}")
    target = StreamTarget(REF, ["id"], "updated_at", RunLog(spark, f"{scratch}/log"), ReplicaStore(f"{scratch}/r"), f"{scratch}/ck", f"{scratch}/bad", name="s")
    query = stream_shared(spark, f"{scratch}/landing", spark.createDataFrame([], FEED).schema, target, replica, fold_after)
    query.awaitTermination()


def held(replica) -> dict[int, tuple]:
    return {r["id"]: (r["name"], r["legacy"]) for r in replica.read().collect()}


SAME = [(i, f"old {i}", at(0)) for i in range(38)]  # 38 and 39 are gone from the source
SYNCED = [*SAME[2:], (0, "sync 0", at(9)), (1, "sync 1", at(5)), (50, "sync 50", at(5))]
CHANGES = [(0, "late 0", at(4), at(31)), (1, "new 1", at(6), at(31)), (39, "back 39", at(7), at(31)), (60, "new 60", at(1), at(31)), (None, "no id", at(1), at(31))]
BOTH = {0: ("sync 0", "code 0"), 1: ("new 1", "code 1"), 39: ("back 39", None), 50: ("sync 50", None), 60: ("new 60", None)}


@pytest.mark.parametrize("order", ["sync first", "stream first", "stream during the sync", "folded during the sync"])
def test_both_jobs_keep_their_rows_in_any_order(spark, scratch, replica, monkeypatch, order):
    if order == "sync first":
        assert sync(spark, scratch, replica, SYNCED).status == "ok"
        stream(spark, scratch, replica, 0, CHANGES)
    else:
        # The stream commits after the sync has read its snapshot and the source, or just before its first commit.
        step = "parts_of" if order == "stream first" else "replace_parts"
        real, once = getattr(SharedReplica, step), []

        def with_stream_before(self, *args):
            if not once:
                once.append(1)
                stream(spark, scratch, replica, 0, CHANGES)
                if order.startswith("folded"):
                    replica.fold()
            return real(self, *args)

        monkeypatch.setattr(SharedReplica, step, with_stream_before)
        assert sync(spark, scratch, replica, SYNCED).status == "ok"
    expected = {i: (f"old {i}", f"code {i}") for i in range(2, 38)} | BOTH
    if order.startswith("folded"):
        # A merged change is a row of the replica like any other and keeps its old columns.
        expected[39] = ("back 39", "code 39")
    assert held(replica) == expected


def test_two_syncs_of_the_same_parts_both_count(spark, scratch, replica, monkeypatch):
    real, once = SharedReplica.replace_parts, []

    def with_other_before(self, *args):
        if not once:
            once.append(1)
            assert sync(spark, scratch, replica, [*SAME, (70, "other", at(2))], "other").status == "ok"
        return real(self, *args)

    monkeypatch.setattr(SharedReplica, "replace_parts", with_other_before)
    everything = [(i, f"sync {i}", at(3)) for i in range(38)]
    assert sync(spark, scratch, replica, everything).status == "ok"
    assert held(replica) == {i: (f"sync {i}", f"code {i}") for i in range(38)} | {70: ("other", None)}


def test_a_small_delta_leaves_most_parts_alone(spark, scratch, replica):
    before = replica.snapshot()
    everything = [(i, f"old {i}", at(0)) for i in range(1, 40)]
    sync(spark, scratch, replica, [*everything, (0, "sync 0", at(9))])
    after = replica.snapshot()
    assert sum(a != b for a, b in zip(before.parts, after.parts, strict=True)) == 1


def test_batches_add_small_folders_and_fold_to_the_same_rows(spark, scratch, replica):
    parts = replica.snapshot().parts
    for batch in range(3):
        stream(spark, scratch, replica, batch, [(batch, f"new {batch}", at(5), at(10 + batch)), (9, f"nine {batch}", at(5), at(10 + batch))])
    now = replica.snapshot()
    assert now.parts == parts and len(now.changes) == 3
    assert spark.read.parquet(*now.changes).count() == 6
    rows = held(replica)
    assert rows[9] == ("nine 2", "code 9") and rows[1] == ("new 1", "code 1") and len(rows) == 40
    assert replica.fold().changes == () and held(replica) == rows
    # A batch that is applied again after a crash adds nothing.
    again = spark.createDataFrame([(9, "again", at(50), at(50))], f"{SOURCE}, _etl_landed_at timestamp")
    assert replica.add_changes(again, "s", 2).changes == () and held(replica) == rows
    assert RunLog(spark, f"{scratch}/log").read().where(F.col("run_id").startswith("stream__s__")).count() == 3


def test_a_failed_sync_leaves_the_rows_of_the_stream(spark, scratch, replica):
    stream(spark, scratch, replica, 0, CHANGES)
    before = held(replica)
    assert sync(spark, scratch, replica, [(1, "a", at(5)), (1, "b", at(5))]).status == "error"
    assert held(replica) == before and before[60] == ("new 60", None)
