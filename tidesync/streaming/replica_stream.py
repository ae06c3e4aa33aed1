"""Keep a replica current from a landed change feed read as a stream.

The feed lands as Parquet files (full row images plus ``landed_at`` and
``batch_id``). A Structured Streaming query reads it with a checkpoint, and
each micro-batch, in ``foreachBatch``:

1. skips itself when the run log already holds its run id (a replay after a
   crash between the log append and the checkpoint commit);
2. writes rows with a NULL key, a NULL cursor or a value the replica type
   cannot hold to a quarantine folder for that batch (written once, kept on
   replay);
3. reduces valid rows to the newest version per key (a combining aggregate,
   so a hot key is reduced map-side);
4. merges them so that an older version never overwrites a newer one (equal
   cursors go to the later landing, as within one batch), and,
   given a key snapshot, drops keys gone from the source (found by a
   key-only anti-join, so replica rows are not shuffled);
5. writes the result as a new replica version and appends one run-log row
   naming it, which publishes the batch.

A restart resumes after the last committed batch; every step is idempotent
per batch, so the result does not depend on how landing batches are grouped
into micro-batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.watermark import cursor_text
from tidesync.operators.changes import newest_per_key
from tidesync.operators.merge import deleted_rows, drop_keys, upsert_newer
from tidesync.operators.transform import add_lineage, conform_to_replica, conform_types, normalize_columns
from tidesync.session import ensure_utc
from tidesync.sources.runlog import RunLog, utc_now
from tidesync.sources.sinks import ReplicaStore, write_once
from tidesync.sources.tables import LANDED, TableRef, folder_bytes, path_exists


# Landing time of the change a stream applied to a row (NULL for rows it did
# not write). Kept in the stream's replica versions to break cursor ties
# across micro-batches; readers of the replica drop it.


@dataclass
class StreamTarget:
    """Where a replica stream keeps its state and output."""

    table: TableRef
    key: Sequence[str]
    cursor: str
    runlog: RunLog
    store: ReplicaStore
    checkpoint: str
    quarantine: str
    name: str | None = None

    @property
    def stream_name(self) -> str:
        if self.name:
            return self.name
        digest = hashlib.sha1(self.checkpoint.encode()).hexdigest()[:10]
        return f"{self.table.source_table}_{digest}"

    @property
    def stage_root(self) -> str:
        """Per-batch intermediate tables, next to the checkpoint."""
        return f"{self.checkpoint.rstrip('/')}-stage"

    def run_id(self, batch_id: int) -> str:
        return f"stream__{self.stream_name}__{batch_id}"


def fits_replica(df: DataFrame, replica_schema: T.StructType) -> "F.Column":
    """True when every value of the row can be stored in the replica's types."""
    existing = {f.name.lower(): f.dataType for f in replica_schema.fields}
    ok = F.lit(True)
    for f in df.schema.fields:
        target = existing.get(f.name.lower())
        if target is None or target == f.dataType or isinstance(target, T.StringType):
            continue
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            continue
        value = F.col(f"`{f.name}`")
        cast = value.try_cast(target)
        ok = ok & (value.isNull() | (cast.isNotNull() & (cast.cast(f.dataType) == value)))
    return ok


def _current_location(target: StreamTarget) -> str | None:
    """The latest published version of the table, whichever job wrote it; None if there is none to read."""
    table = target.table
    of_table = (
        (F.col("source_alias") == table.source_alias)
        & (F.col("source_schema") == table.source_schema)
        & (F.col("source_table") == table.source_table)
    )
    log = target.runlog.read().where(of_table & (F.col("status") == "ok") & F.col("location").isNotNull())
    location = log.agg(F.max_by("location", F.col("seq"))).first()[0]
    return location if location is not None and path_exists(target.runlog.spark, location) else None


def _already_logged(target: StreamTarget, batch_id: int) -> bool:
    run_id = target.run_id(batch_id)
    return target.runlog.read().where((F.col("run_id") == run_id) & (F.col("status") == "ok")).limit(1).count() > 0


def winning_changes(
    batch: DataFrame, batch_id: int, target: StreamTarget, replica_schema: T.StructType, synced_at: dt.datetime | None = None
) -> tuple[DataFrame, int, str | None]:
    """The newest valid row per key of a persisted micro-batch, ready for the replica.

    Rows that the replica cannot take go to the quarantine. Also returns the
    number of valid rows and their largest cursor as text.
    """
    cursor = target.cursor
    images = batch.drop("landed_at", "batch_id")
    valid_test = fits_replica(images, replica_schema) & F.col(f"`{cursor}`").isNotNull()
    for k in target.key:
        valid_test = valid_test & F.col(f"`{k}`").isNotNull()
    flagged = batch.withColumn("__valid", valid_test)
    write_once(
        flagged.where(~F.col("__valid")).drop("__valid").withColumn("quarantined_in", F.lit(batch_id)),
        f"{target.quarantine}/batch={batch_id}",
    )
    valid = flagged.where(F.col("__valid")).drop("__valid")
    # The micro-batch is persisted, so this aggregate is an in-memory pass.
    # (Metrics observed on it would report to the micro-batch's own session,
    # not to the session that runs the merge.)
    metrics = valid.agg(
        F.count(F.lit(1)).alias("rows"),
        cursor_text(F.max(F.col(f"`{cursor}`")), batch.schema[cursor].dataType).alias("max_cursor"),
    ).first()
    winners = newest_per_key(valid, target.key, cursor)
    prepared = add_lineage(
        conform_types(normalize_columns(winners.drop("batch_id"))),
        target.table.source_alias,
        target.table.source_schema,
        target.table.source_table,
        synced_at,
    )
    if synced_at is None:
        # A landed change is loaded as of its landing: stamp rows with it.
        prepared = prepared.withColumn("_etl_synced_at", F.col("landed_at"))
    # The landing time travels with the row, so that a later batch holding the
    # same cursor value, landed later, wins as it would in one batch.
    prepared = prepared.withColumn(LANDED, F.col("landed_at")).drop("landed_at")
    return prepared, int(metrics["rows"]), metrics["max_cursor"]


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    target: StreamTarget,
    start: DataFrame,
    synced_at: dt.datetime | None = None,
    key_snapshot: Callable[[], DataFrame] | None = None,
    broadcast_bytes: int = 64 * 1024 * 1024,
) -> str | None:
    """Apply one micro-batch of change rows to the replica.

    Returns the location of the version it wrote, or None when the batch
    changed nothing (or was already applied).
    """
    if _already_logged(target, batch_id):
        return None
    started = utc_now()
    location = _current_location(target)
    current = start if location is None else spark.read.parquet(location)
    key = [k.lower() for k in target.key]
    cursor = target.cursor

    batch = batch.persist()
    prepared, rows_loaded, max_cursor = winning_changes(batch, batch_id, target, current.schema, synced_at)
    attempt = f"{target.stage_root}/batch={batch_id}/attempt-{uuid.uuid4().hex}"
    if LANDED not in current.columns:
        current = current.withColumn(LANDED, F.lit(None).cast(T.TimestampType()))
    # The batch's winning rows are staged (per attempt) and broadcast into the
    # merge when their stored size is small, so the replica is not shuffled.
    winners_path = f"{attempt}/winners"
    conform_to_replica(prepared, current.schema).write.mode("errorifexists").parquet(winners_path)
    delta = spark.read.parquet(winners_path)
    small = folder_bytes(spark, winners_path) <= broadcast_bytes
    merged = upsert_newer(current, delta, key, cursor.lower(), broadcast_delta=small, tie=LANDED)

    rows_deleted = 0
    if key_snapshot is not None:
        # Keys of the merged replica missing from the snapshot: a key-only
        # anti-join, staged per attempt and counted; then dropped map-side
        # when few.
        vanished_path = f"{attempt}/vanished"
        deleted_rows(merged.select(*[F.col(f"`{k}`") for k in key]), key_snapshot(), key).write.mode(
            "errorifexists"
        ).parquet(vanished_path)
        vanished = spark.read.parquet(vanished_path)
        rows_deleted = vanished.count()
        if rows_deleted:
            merged = drop_keys(merged, vanished, key, broadcast_keys=folder_bytes(spark, vanished_path) <= broadcast_bytes)
    # An empty micro-batch with nothing to delete leaves the replica as it is:
    # no version is written and the log row's location is NULL.
    unchanged = location is not None and rows_loaded == 0 and rows_deleted == 0
    new_location = None if unchanged else target.store.write_version(merged, target.table.target_table)
    batch.unpersist()
    target.runlog.append(
        [
            {
                "run_id": target.run_id(batch_id),
                "source_alias": target.table.source_alias,
                "source_schema": target.table.source_schema,
                "source_table": target.table.source_table,
                "target_table": target.table.target_table,
                "mode": "incremental",
                "incremental_column": cursor,
                "last_value": max_cursor,
                "last_value_column": cursor if max_cursor is not None else None,
                "started_at": started,
                "finished_at": utc_now(),
                "status": "ok",
                "rows_loaded": rows_loaded,
                "rows_deleted": rows_deleted,
                "location": new_location,
            }
        ]
    )
    return new_location


def sync_stream(
    spark: SparkSession,
    feed_path: str,
    feed_schema: T.StructType,
    start: DataFrame,
    target: StreamTarget,
    synced_at: dt.datetime | None = None,
    key_snapshot: Callable[[], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the replica stream over the Parquet files at ``feed_path``.

    ``start`` is the replica before the stream's first batch. With
    ``available_now`` the query processes what has landed and stops (call
    ``awaitTermination``); otherwise it polls every ``processing_time``.
    Returns the streaming query.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, target, start, synced_at, key_snapshot)

    writer = feed.writeStream.foreachBatch(each).option("checkpointLocation", target.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_replica(spark: SparkSession, target: StreamTarget, start: DataFrame) -> DataFrame:
    """The replica version the stream has published last (``start`` before any),
    without the stream's own landing-time column."""
    location = _current_location(target)
    if location is None:
        return start
    df = spark.read.parquet(location)
    return df.drop(LANDED) if LANDED in df.columns else df
