"""Property: when every change raises the cursor, incremental syncs keep the
replica equal to the source, a repeated run changes nothing, and a full
refresh agrees on the data columns. Histories are generated here."""

from __future__ import annotations

import itertools
import tempfile

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tidesync.plans import sync as jobs
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore

REF = jobs.TableRef("src", "public", "items")
SCHEMA = "id bigint, Val string, Ver bigint"

# A history: the first snapshot, then steps of (updates, deletes, inserts).
ids = st.integers(min_value=1, max_value=30)
values = st.one_of(st.none(), st.text(alphabet="ab é'", max_size=3))
snapshot = st.dictionaries(ids, values, max_size=12)
step = st.tuples(st.dictionaries(ids, values, max_size=5), st.sets(ids, max_size=4), st.dictionaries(ids, values, max_size=4))
histories = st.tuples(snapshot, st.lists(step, min_size=1, max_size=2))


def apply_history(first, steps):
    """Source snapshots as {id: (value, version)}; every change gets a new, higher version."""
    counter = itertools.count(1)
    current = {k: (v, next(counter)) for k, v in first.items()}
    out = [dict(current)]
    for updates, deletes, inserts in steps:
        for k, v in {**updates, **inserts}.items():
            current[k] = (v, next(counter))
        for k in deletes:
            current.pop(k, None)
        out.append(dict(current))
    return out


def frame(spark, snap):
    return spark.createDataFrame([(k, v, ver) for k, (v, ver) in sorted(snap.items())], SCHEMA)


def data(spark, location):
    return sorted((r["id"], r["val"], r["ver"]) for r in spark.read.parquet(location).collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@example(({}, [({}, set(), {})]))
@given(histories)
def test_incremental_sync_converges_to_source(spark, history):
    first, steps = history
    snaps = apply_history(first, steps)
    work = tempfile.mkdtemp(prefix="tidesync-prop-")
    log, store = RunLog(spark, f"{work}/log"), ReplicaStore(f"{work}/replicas")
    current, location = None, None
    for i, snap in enumerate(snaps):
        res = jobs.sync_incremental(spark, frame(spark, snap), REF, ["id"], "Ver", current, log, store, f"r{i}",
                                    stage_root=f"{work}/stage{i}")
        assert res.status == "ok", res.log_row["error_message"]
        location = res.location or location  # no new version when nothing changed
        current = spark.read.parquet(location)
        expected = sorted((k, v, ver) for k, (v, ver) in snap.items())
        assert data(spark, location) == expected

    again = jobs.sync_incremental(spark, frame(spark, snaps[-1]), REF, ["id"], "Ver", current, log, store, "again",
                                  stage_root=f"{work}/stage-again")
    assert again.log_row["rows_loaded"] == 0 and again.log_row["rows_deleted"] == 0
    assert again.location is None  # nothing to apply: no new version

    full = jobs.sync_full_refresh(spark, frame(spark, snaps[-1]), REF, current, log, store, "full")
    assert data(spark, full.location) == data(spark, location)
