"""An incremental sync and a change stream that update one replica side by side.

Both write to a :class:`~tidesync.sources.shared_replica.SharedReplica`. The sync
merges its rows into the parts they belong to; the stream adds its changes beside
them. The result is that of the stream applied to the output of the sync, whichever
commits first and however often they alternate:

* a change wins over a row that the sync loaded only if its cursor is later;
* a key that the source no longer has stays if a change for it landed during the sync.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.watermark import cursor_text
from tidesync.operators.merge import DuplicateKeyError, check_unique_key, deleted_rows, drop_keys, upsert
from tidesync.operators.transform import conform_to_replica, evolve_schema, incremental_extract
from tidesync.plans.sync import SyncResult, check_fits, error_text, log_attempt, prepare_batch
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog, utc_now
from tidesync.sources.shared_replica import Outdated, SharedReplica, Snapshot
from tidesync.sources.tables import LANDED, TableRef, remove_own_folder
from tidesync.streaming.replica_stream import StreamTarget, winning_changes


def _merged(replica: SharedReplica, base: Snapshot, seen: Snapshot, delta: DataFrame, vanished: DataFrame, parts: set[int]) -> DataFrame:
    """The new rows of ``parts``: those of ``base`` with the sync's delta, without its vanished keys.

    If another job has merged changes since the sync started (``seen``), rows
    written by them are newer than the sync's view of the source and stay.
    """
    key, cursor = replica.key, replica.cursor
    current = evolve_schema(replica.rows(base, parts), delta.schema)
    delta = conform_to_replica(delta, current.schema).withColumn(LANDED, F.lit(None).cast("timestamp"))
    streamed = current.where(F.col(LANDED).isNotNull())
    newer = streamed.select(*key, F.col(cursor).alias("__streamed"))
    delta = delta.join(newer, key, "left").where(F.col("__streamed").isNull() | (F.col("__streamed") <= F.col(cursor))).drop("__streamed")
    if base.number != seen.number:
        known = replica.rows(seen, parts).where(F.col(LANDED).isNotNull())
        vanished = vanished.join(streamed.select(*key, LANDED).exceptAll(known.select(*key, LANDED)), key, "left_anti")
    return drop_keys(upsert(current, delta, key), vanished, key)


def sync_shared(
    spark: SparkSession,
    source: DataFrame,
    table: TableRef,
    cursor: str,
    replica: SharedReplica,
    runlog: RunLog,
    run_id: str,
    watermark: str | None,
    synced_at: dt.datetime | None = None,
) -> SyncResult:
    """One incremental sync into a replica that others may write to as well.

    Only parts with a changed or vanished key are read and rewritten. A delta
    with a repeated or NULL key, or with a value that does not fit, fails the
    sync and leaves the replica as the others make it.
    """
    ensure_utc(spark)
    started, stage, key = utc_now(), new_work_dir(spark, "stage"), replica.key
    try:
        seen = replica.snapshot()
        batch = prepare_batch(incremental_extract(source, cursor, watermark), table, synced_at)
        counts = Observation("delta")
        newest = cursor_text(F.max(F.col(f"`{cursor.lower()}`")), source.schema[cursor].dataType)
        batch.observe(counts, F.count(F.lit(1)).alias("rows"), newest.alias("newest")).write.parquet(f"{stage}/delta")
        delta = spark.read.parquet(f"{stage}/delta")
        if check_unique_key(delta, key).limit(1).count():
            raise DuplicateKeyError(f"key {key} repeats or is NULL in the delta")
        check_fits(delta, replica.rows(seen), key)

        there = source.select(*[F.col(f"`{c}`").alias(c.lower()) for c in source.columns if c.lower() in key])
        deleted_rows(replica.rows(seen).select(*key), there, key).write.parquet(f"{stage}/vanished")
        vanished = spark.read.parquet(f"{stage}/vanished")
        n_parts, base = len(seen.parts), seen
        own = replica.parts_of(delta.select(*key).union(vanished), n_parts)
        while True:
            touched = own | replica.changed_parts(base)
            try:
                done = replica.replace_parts(base, touched, _merged(replica, base, seen, delta, vanished, touched))
                break
            except Outdated:
                # Changes that landed since the start stay beside the parts: the stream comes after the sync.
                base = replica.snapshot().with_changes_of(seen)
        row = log_attempt(
            runlog, table, run_id, "incremental", started, "ok", cursor=cursor, last_value=counts.get["newest"] or watermark,
            rows_loaded=counts.get["rows"], rows_deleted=vanished.count(), location=f"{replica.root}/snapshots/{done.number:020d}" if touched else None,
        )
        return SyncResult(table, "ok", row, row["location"])
    except Exception as exc:
        return SyncResult(table, "error", log_attempt(runlog, table, run_id, "incremental", started, "error", cursor=cursor, error=error_text(exc)))
    finally:
        remove_own_folder(spark, stage)


def stream_shared(
    spark: SparkSession,
    feed_path: str,
    feed_schema: T.StructType,
    target: StreamTarget,
    replica: SharedReplica,
    fold_after: int = 50,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that adds each batch of landed changes to the replica, until it has caught up.

    Invalid rows go to the quarantine of ``target``. Once ``fold_after`` batches
    have gathered, they are merged into the parts. Returns the streaming query.
    """
    ensure_utc(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        now, started = replica.snapshot(), utc_now()
        if now.batches.get(target.stream_name, -1) >= batch_id:
            return
        batch = batch.persist()
        winners, rows, newest = winning_changes(batch, batch_id, target, now.struct)
        done = replica.add_changes(conform_to_replica(winners, now.struct), target.stream_name, batch_id)
        batch.unpersist()
        log_attempt(
            target.runlog, target.table, target.run_id(batch_id), "incremental", started, "ok", cursor=target.cursor, last_value=newest,
            rows_loaded=rows, location=f"{replica.root}/snapshots/{done.number:020d}",
        )
        if len(done.changes) >= fold_after:
            replica.fold()

    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(feed_path).writeStream.foreachBatch(apply).option("checkpointLocation", target.checkpoint)
    return writer.trigger(availableNow=True).start()
