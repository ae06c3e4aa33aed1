"""Alert when a table's next successful run fails to arrive, watching the run log as a stream.

A missing run writes nothing, so no row can raise the alert. Instead the newest
end of any run serves as the clock: a table's wait is overdue once the clock has
passed it, whichever table moved the clock.

Each micro-batch stores the runs it brought and looks again at the tables they
belong to. It keeps only waits that lasted too long or are still open, a few rows
per table. The newest look at a table replaces earlier ones, so late runs correct
alerts. Both folders are written once per batch, so a restart neither loses nor
repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.operators.history import TABLE, waits_for_success
from tidesync.session import ensure_utc
from tidesync.sources.sinks import write_once

PATIENCE = dt.timedelta(hours=2)
_RUNS = "seq long, source_alias string, source_schema string, source_table string, status string, started_at timestamp, finished_at timestamp"
_WAITS = "source_alias string, source_schema string, source_table string, waits_from timestamp, resolved_at timestamp, failed_runs long"


def _look_again(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, patience: dt.timedelta) -> None:
    columns = [x.split()[0] for x in _RUNS.split(", ")]
    write_once(batch.select(*columns).dropDuplicates(["seq"]), f"{state}/runs/batch={batch_id}")
    runs = spark.read.schema(f"{_RUNS}, batch long").parquet(f"{state}/runs").where(F.col("batch") <= batch_id)
    touched = runs.where(F.col("batch") == batch_id).select(*TABLE).distinct()
    waits = waits_for_success(runs.drop("batch").join(touched, TABLE, "left_semi"))
    notable = waits.where(F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("waits_from") + F.lit(patience)))
    # A table without a notable wait still gets a row, which replaces what was known of it.
    write_once(touched.join(notable, TABLE, "left"), f"{state}/waits/batch={batch_id}")


def watch_runs(
    spark: SparkSession,
    log_path: str,
    schema: T.StructType,
    state: str,
    checkpoint: str,
    patience: dt.timedelta = PATIENCE,
    max_files_per_trigger: int | None = None,
):
    """Start watching the run log at ``log_path`` until all that has landed is seen; returns the query."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    look = lambda batch, batch_id: _look_again(spark, batch, batch_id, state, patience)
    return reader.parquet(log_path).writeStream.foreachBatch(look).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_overdue(spark: SparkSession, state: str, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """The alerts as of now: since when a table was overdue, when its next success came, and the failures until then."""
    clock = spark.read.schema(f"{_RUNS}, batch long").parquet(f"{state}/runs").agg(F.max("finished_at")).first()[0]
    waits = spark.read.schema(f"{_WAITS}, batch long").parquet(f"{state}/waits")
    newest = waits.groupBy(*TABLE).agg(F.max("batch").alias("batch"))
    since = F.col("waits_from") + F.lit(patience)
    overdue = since < F.coalesce("resolved_at", F.lit(clock).cast("timestamp"))
    return waits.join(newest, [*TABLE, "batch"], "left_semi").where(overdue).select(*TABLE, since.alias("overdue_since"), "resolved_at", "failed_runs")
