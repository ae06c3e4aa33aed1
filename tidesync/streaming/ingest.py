"""Land a change feed into a clean append-only table, as a stream.

Each micro-batch (in ``foreachBatch``) sends rows with a NULL key or NULL
cursor to a quarantine folder for that batch (written once), reduces the rest to one row per
distinct image (the source columns, NULLs equal, arrays as ordered lists)
with its earliest landing, drops images the clean table already holds, and
appends the remainder. Re-running a batch after a crash keeps its committed
quarantine folder and finds its clean rows already present, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.operators.changes import dedupe_images, image_columns
from tidesync.session import ensure_utc
from tidesync.sources.sinks import write_once
from tidesync.sources.tables import path_exists


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    clean_path: str,
    quarantine_path: str,
    key: Sequence[str] = ("id",),
    cursor: str = "updated_at",
    broadcast_keys: int = 2_000_000,
) -> None:
    """Quarantine malformed rows and append new distinct images of one batch."""
    batch = batch.persist()
    valid = F.col(f"`{cursor}`").isNotNull()
    for k in key:
        valid = valid & F.col(f"`{k}`").isNotNull()
    write_once(batch.where(~valid).withColumn("quarantined_in", F.lit(batch_id)), f"{quarantine_path}/batch={batch_id}")
    image = image_columns(batch)
    fresh = dedupe_images(batch.where(valid), image)
    existing = _existing(spark, clean_path, fresh.schema)
    if existing is not None:
        # Only images of this batch's keys can repeat: narrow the clean table
        # to those keys with a broadcast semi-join when the key set is small,
        # so the clean table is filtered map-side rather than shuffled.
        batch_keys = fresh.select(*key).distinct()
        small = batch_keys.count() <= broadcast_keys
        same_keys = existing.join(F.broadcast(batch_keys) if small else batch_keys, list(key), "left_semi")
        on = [fresh[c].eqNullSafe(same_keys[c]) for c in image]
        fresh = fresh.join(same_keys.select(*image), on, "left_anti")
    fresh.write.mode("append").parquet(clean_path)
    batch.unpersist()


def ingest_changes(
    spark: SparkSession,
    feed_path: str,
    feed_schema: T.StructType,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the landing stream; returns the streaming query."""
    ensure_utc(spark)
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, clean_path, quarantine_path)

    writer = reader.parquet(feed_path).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
