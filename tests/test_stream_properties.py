"""Property: the replica stream's result does not depend on how landing
batches are grouped into micro-batches. Feeds are generated here, with late
older versions, ties on the cursor, repeats and invalid rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import TableRef
from tidesync.streaming.replica_stream import StreamTarget, current_replica, sync_stream

FEED = "id bigint, Number string, updated_at timestamp, landed_at timestamp, batch_id bigint"
REPLICA = "id bigint, number string, updated_at timestamp, _etl_synced_at timestamp"
BASE = dt.datetime(2026, 6, 15, 10, 0, 0, tzinfo=dt.timezone.utc)

change = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),          # id (NULL is invalid)
    st.sampled_from(["a", "b", None]),                # value
    st.one_of(st.none(), st.integers(0, 5)),          # cursor minutes (NULL is invalid)
    st.integers(1, 4),                                # landing batch
)
feeds = st.lists(change, min_size=1, max_size=14)


def rows(feed):
    out = []
    for i, (key, value, minute, batch) in enumerate(feed):
        updated = None if minute is None else BASE + dt.timedelta(minutes=minute)
        landed = BASE + dt.timedelta(hours=batch, seconds=i)
        out.append((key, value, updated, landed, batch))
    return out


def run(spark, feed, per_batch: bool):
    work = tempfile.mkdtemp(prefix="tidesync-streamprop-")
    landing = f"{work}/landing"
    data = rows(feed)
    for b in sorted({r[4] for r in data}):
        spark.createDataFrame([r for r in data if r[4] == b], FEED).write.mode("append").parquet(f"{landing}/b={b}")
    start = spark.createDataFrame(
        [(1, "old", BASE + dt.timedelta(minutes=2), BASE), (7, "keep", None, BASE)], REPLICA
    )
    target = StreamTarget(TableRef("s", "p", "t"), ["id"], "updated_at", RunLog(spark, f"{work}/log"),
                          ReplicaStore(f"{work}/rep"), f"{work}/ck", f"{work}/q", name="t")
    schema = spark.createDataFrame([], FEED).schema
    sync_stream(spark, landing, schema, start, target, max_files_per_trigger=1 if per_batch else None).awaitTermination()
    got = current_replica(spark, target, start)
    return sorted((r["id"], r["number"], r["updated_at"], r["_etl_synced_at"]) for r in got.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@example([(2, "a", 3, 1), (2, "b", 3, 2), (1, "x", 2, 1), (1, "y", 2, 3)])
@given(feeds)
def test_micro_batch_grouping_does_not_change_the_replica(spark, feed):
    assert run(spark, feed, per_batch=True) == run(spark, feed, per_batch=False)
