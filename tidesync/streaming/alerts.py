"""Alert on bursts of failed runs, watching the run log as a stream.

Event time is ``started_at``; windows are tumbling UTC hours. A source hour
with at least ``threshold`` distinct failed runs raises an alert that carries
the error count and the number of distinct tables among them.

Every run counts however late it lands, so the query keeps no event-time
watermark: its state (the seqs seen, for de-duplication, and one aggregate
per source hour with errors) grows with the failed runs, not with all runs.
The aggregation runs in ``update`` mode; each micro-batch upserts the changed
alert rows into the alert table, which is rewritten as a new version per
batch (it holds one row per alerting source hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.session import ensure_utc
from tidesync.sources.sinks import write_once
from tidesync.sources.tables import path_exists

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("source_alias", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("errors", T.LongType()),
        T.StructField("tables", T.LongType()),
    ]
)


_PUBLISHED = T.StructType([T.StructField("batch", T.LongType())])


def error_counts(runs: DataFrame) -> DataFrame:
    """Distinct failed runs per source and UTC hour, with distinct tables.

    Works on a batch or a streaming DataFrame.
    """
    errors = runs.where(F.col("status") == "error").dropDuplicates(["seq"])
    return errors.groupBy("source_alias", F.window("started_at", "1 hour").alias("w")).agg(
        F.count("*").alias("errors"),
        F.size(F.collect_set(F.struct("source_schema", "source_table"))).cast("long").alias("tables"),
    ).select(
        "source_alias",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("errors").cast("long").alias("errors"),
        "tables",
    )


def _versions(path: str) -> str:
    return f"{path}/v"


def read_alerts(spark: SparkSession, path: str, threshold: int = 3) -> DataFrame:
    """The latest alert table: source hours with at least ``threshold`` errors."""
    top = None
    if path_exists(spark, f"{path}/published"):
        latest = spark.read.schema(_PUBLISHED).parquet(f"{path}/published")
        top = latest.agg(F.max("batch")).first()[0]
    if top is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{_versions(path)}/batch={top}").where(F.col("errors") >= threshold)


def run_alerts(
    spark: SparkSession,
    runs_path: str,
    runs_schema: T.StructType,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the alert stream over the run-log files at ``runs_path``.

    Each micro-batch merges its updated (source, hour) counts into the
    previous alert table and publishes the result as version ``batch_id``;
    a replayed batch keeps a version already committed. Returns the
    streaming query.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(runs_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = error_counts(reader.parquet(runs_path))

    def each(updated: DataFrame, batch_id: int) -> None:
        previous = None
        if path_exists(spark, f"{alerts_path}/published"):
            done = spark.read.schema(_PUBLISHED).parquet(f"{alerts_path}/published")
            prior = done.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if prior is not None:
                previous = spark.read.schema(ALERT_SCHEMA).parquet(f"{_versions(alerts_path)}/batch={prior}")
        keys = ["source_alias", "window_start"]
        merged = updated if previous is None else previous.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
        write_once(merged, f"{_versions(alerts_path)}/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(f"{alerts_path}/published")

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
