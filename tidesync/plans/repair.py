"""Make a replica match its source again, whatever the watermark has missed.

Incremental syncs never see rows that changed without a later cursor. A repair
compares source and replica by checksums, reads again only where they differ, and
writes what differs from the source. Values that the replica cannot hold are put
aside, row by row, and stop no others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators.checksums import differing_ranges
from tidesync.operators.merge import compare_rows, drop_keys, upsert
from tidesync.operators.transform import conform_to_replica, conform_types, evolve_schema, normalize_columns
from tidesync.plans.sync import SyncResult, error_text, log_attempt, prepare_batch
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog, utc_now
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import TableRef, remove_own_folder
from tidesync.streaming.replica_stream import fits_replica


def repair_replica(
    spark: SparkSession,
    source: DataFrame,
    table: TableRef,
    key: Sequence[str],
    compared: Sequence[str],
    current: DataFrame,
    runlog: RunLog,
    store: ReplicaStore,
    run_id: str,
    quarantine: str,
    synced_at: dt.datetime | None = None,
) -> SyncResult:
    """Write a new version of ``current`` that equals ``source`` in the ``compared`` columns.

    Rows that already match keep their values and load time. Rows with a value
    that the replica cannot hold are written to ``quarantine``; their old rows
    stay. The run is logged without a watermark, so the stored one stays in force.
    A replica that matches already gets no new version.
    """
    ensure_utc(spark)
    started, stage = utc_now(), new_work_dir(spark, "stage")
    try:
        sides = differing_ranges(conform_types(normalize_columns(source)), current, key, compared)
        compare_rows(*sides, key, compared).select(*key, "kind").write.parquet(f"{stage}/differences")
        found = spark.read.parquet(f"{stage}/differences")
        batch = normalize_columns(source).join(found.where("kind != 'extra'").select(*key), list(key), "left_semi")
        fits = fits_replica(batch, current.schema)
        batch.where(~fits).write.parquet(quarantine)
        delta = prepare_batch(batch.where(fits), table, synced_at)
        target = evolve_schema(current, delta.schema)
        extra = found.where("kind = 'extra'")
        loaded, deleted = batch.where(fits).count(), extra.count()
        location = None
        if loaded or deleted:
            location = store.write_version(drop_keys(upsert(target, conform_to_replica(delta, target.schema), key), extra, key), table.target_table)
        row = log_attempt(runlog, table, run_id, "incremental", started, "ok", rows_loaded=loaded, rows_deleted=deleted, location=location)
        return SyncResult(table, "ok", row, location)
    except Exception as exc:
        return SyncResult(table, "error", log_attempt(runlog, table, run_id, "incremental", started, "error", error=error_text(exc)))
    finally:
        remove_own_folder(spark, stage)
