"""Streaming jobs over the stored change feed and run log.

Each function reads its input table as a stream (the stored Parquet file is
addressed with a one-name glob, which the file source accepts), runs the job
to completion with an ``availableNow`` trigger and a fresh checkpoint under
the session's checkpoint folder, and returns the job's result table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidesync.operators.changes import is_valid
from tidesync.plans.invoice_reports import CURSOR, INVOICES, KEY, MANUAL_RUN_ID, RUN_TIME, stored_watermark
from tidesync.plans.shared_sync import stream_shared, sync_shared
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog
from tidesync.sources.shared_replica import SharedReplica
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import read_table
from tidesync.streaming import alerts, ingest, overdue
from tidesync.streaming.replica_stream import StreamTarget


def stream_glob(folder: str, name: str) -> str:
    """A glob naming exactly the stored table ``name`` (streams need a glob or folder)."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def replica_stream_target(spark: SparkSession, work: str) -> StreamTarget:
    """State folders of one invoice replica stream under ``work``."""
    return StreamTarget(
        table=INVOICES,
        key=KEY,
        cursor=CURSOR,
        runlog=RunLog(spark, f"{work}/sync_runs"),
        store=ReplicaStore(f"{work}/replicas"),
        checkpoint=f"{work}/checkpoint",
        quarantine=f"{work}/quarantine",
        name="invoices",
    )


def run_replica_stream(
    spark: SparkSession,
    feed_path: str,
    feed_schema,
    start: DataFrame,
    work: str,
    key_snapshot=None,
) -> DataFrame:
    """Run the invoice replica stream over ``feed_path`` until it has caught up.

    The stream's state is kept under ``work``, so a later call with the same
    folder goes on where this one ends. Each batch stores its changes beside the
    replica. A key snapshot is read once all changes are stored.
    """
    target = replica_stream_target(spark, work)
    replica = SharedReplica(spark, f"{work}/shared", KEY, CURSOR)
    if replica.snapshot() is None:
        replica.create(start, parts=16)
    stream_shared(spark, feed_path, feed_schema, target, replica).awaitTermination()
    if key_snapshot is not None:
        replica.drop_missing(key_snapshot())
    return replica.read()


def sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice replica after streaming the whole change feed onto it."""
    ensure_utc(spark)
    feed = read_table(spark, folder, "invoice_changes")
    start = read_table(spark, folder, "invoices_replica")
    return run_replica_stream(spark, stream_glob(folder, "invoice_changes"), feed.schema, start, new_work_dir(spark, "stream"))


def sync_stream_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """As sync_stream, also dropping ids absent from the source and the feed's valid rows.

    The key snapshot is read after the rows of the feed.
    """
    ensure_utc(spark)
    feed = read_table(spark, folder, "invoice_changes")
    start = read_table(spark, folder, "invoices_replica")

    def snapshot() -> DataFrame:
        source_ids = read_table(spark, folder, "invoices").select("id")
        feed_ids = read_table(spark, folder, "invoice_changes").where(is_valid()).select("id")
        return source_ids.unionByName(feed_ids)

    return run_replica_stream(
        spark, stream_glob(folder, "invoice_changes"), feed.schema, start, new_work_dir(spark, "stream"), snapshot
    )


def sync_during_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice replica after an incremental sync and the change stream have updated it at the same time."""
    ensure_utc(spark)
    work = new_work_dir(spark, "shared")
    target = replica_stream_target(spark, work)
    replica = SharedReplica(spark, f"{work}/shared", KEY, CURSOR)
    replica.create(read_table(spark, folder, "invoices_replica"), parts=16)
    feed = read_table(spark, folder, "invoice_changes")

    def sync():
        source, last = read_table(spark, folder, "invoices"), stored_watermark(spark, folder)
        return sync_shared(spark, source, INVOICES, CURSOR, replica, target.runlog, MANUAL_RUN_ID, last, RUN_TIME)

    with ThreadPoolExecutor(1) as beside:
        running = beside.submit(sync)
        stream_shared(spark, stream_glob(folder, "invoice_changes"), feed.schema, target, replica).awaitTermination()
        running.result()
    return replica.read()


def ingest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The clean append-only change table landed from the feed."""
    ensure_utc(spark)
    work = new_work_dir(spark, "ingest")
    feed = read_table(spark, folder, "invoice_changes")
    query = ingest.ingest_changes(
        spark, stream_glob(folder, "invoice_changes"), feed.schema, f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/clean")


def run_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Source hours with three or more failed runs, from the run log read as a stream."""
    ensure_utc(spark)
    work = new_work_dir(spark, "alerts")
    runs = read_table(spark, folder, "sync_runs")
    query = alerts.run_alerts(spark, stream_glob(folder, "sync_runs"), runs.schema, f"{work}/alerts", f"{work}/checkpoint")
    query.awaitTermination()
    return alerts.read_alerts(spark, f"{work}/alerts", 3)


def overdue_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose next successful run did not arrive within two hours, from the run log read as a stream."""
    ensure_utc(spark)
    work = new_work_dir(spark, "overdue")
    schema = read_table(spark, folder, "sync_runs").schema
    overdue.watch_runs(spark, stream_glob(folder, "sync_runs"), schema, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return overdue.read_overdue(spark, f"{work}/state")
