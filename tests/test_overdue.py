"""Alerts on runs that fail to arrive, on made-up run logs that land in parts."""

from __future__ import annotations

import datetime as dt

from tidesync.streaming import overdue

RUN = "seq long, source_alias string, source_schema string, source_table string, status string, started_at timestamp, finished_at timestamp"


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def look(spark, folder, batch, runs) -> set[tuple]:
    """Land some runs (number, table, status, end), let the stream catch up, and return the alerts in hours."""
    rows = [(seq, "db", "s", table, status, at(end - 0.1), at(end)) for seq, table, status, end in runs]
    frame = spark.createDataFrame(rows, RUN)
    if rows:
        frame.coalesce(1).write.parquet(f"{folder}/log/part={batch}")
    overdue.watch_runs(spark, f"{folder}/log", frame.schema, f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    hours = lambda t: None if t is None else round((t - at(0).replace(tzinfo=None)).total_seconds() / 3600, 1)
    return {(r["source_table"], hours(r["overdue_since"]), hours(r["resolved_at"]), r["failed_runs"]) for r in overdue.read_overdue(spark, f"{folder}/state").collect()}


def test_alerts_rise_without_a_run_and_are_corrected_by_late_ones(spark, scratch):
    assert look(spark, scratch, 0, [(1, "a", "ok", 1), (2, "b", "ok", 1), (3, "a", "ok", 2)]) == set()
    # Only "a" runs on; its run shows that "b" is overdue.
    assert look(spark, scratch, 1, [(4, "a", "ok", 3.5)]) == {("b", 3, None, 0)}
    assert look(spark, scratch, 2, []) == {("b", 3, None, 0)}  # a restart repeats nothing
    assert look(spark, scratch, 3, [(5, "b", "error", 2), (5, "b", "error", 2), (6, "b", "ok", 5)]) == {("b", 3, 5, 1)}
    # A success lands late: the wait before it was short enough, the one after it was not.
    assert look(spark, scratch, 4, [(7, "b", "ok", 2.9)]) == {("b", 4.9, 5, 0)}
    assert look(spark, scratch, 5, [(8, "b", "ok", 4)]) == set()
