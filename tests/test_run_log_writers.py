"""Several writers share one run log, and keys may have several columns."""

from __future__ import annotations

import datetime as dt

from tidesync.operators.changes import newest_per_key
from tidesync.operators.history import fold_state
from tidesync.sources.runlog import RunLog, utc_now


def _row(table: str) -> dict:
    now = utc_now()
    names = {"source_alias": "a", "source_schema": "public", "source_table": table, "target_table": table}
    return names | {"run_id": "manual", "mode": "full_refresh", "started_at": now, "finished_at": now, "status": "ok", "rows_loaded": 1, "rows_deleted": 0}


def test_two_writers_keep_every_table(spark, scratch):
    one, two = RunLog(spark, f"{scratch}/log"), RunLog(spark, f"{scratch}/log")
    for writer, table in ((one, "t1"), (two, "t2"), (one, "t3"), (two, "t4"), (one, "t5")):
        writer.append([_row(table)])
    rows = one.read().collect()
    assert len({r["seq"] for r in rows}) == 5
    assert sorted(r["source_table"] for r in fold_state(one.read()).collect()) == ["t1", "t2", "t3", "t4", "t5"]
    assert [r["source_table"] for r in sorted(rows, key=lambda r: r["seq"])] == ["t1", "t2", "t3", "t4", "t5"]


def test_newest_version_of_a_composite_key(spark):
    at = dt.datetime(2026, 1, 1)
    later = at + dt.timedelta(hours=1)
    rows = [(1, 1, "old", at, at), (1, 1, "new", later, at), (1, 2, "other", at, at), (None, 2, "no key", later, at)]
    changes = spark.createDataFrame(rows, "a int, b int, v string, updated_at timestamp, landed_at timestamp")
    assert sorted(r["v"] for r in newest_per_key(changes, ["a", "b"]).collect()) == ["new", "other"]
