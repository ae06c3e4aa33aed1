"""End-to-end sync jobs: one table incrementally or in full, or every table.

Publication protocol. A job writes the new replica as a fresh version folder
and then appends one run-log row that carries its location, row counts and
new watermark. A run with nothing to apply (no delta rows, no vanished keys,
no new columns) writes no version and logs a NULL location. Readers take the current version and watermark from the log
(:func:`tidesync.operators.history.fold_state`), so the append is the single
commit point: a crash before it leaves the previous version and watermark
current, and a rerun converges. A failed table appends an error row with zero
rows and no watermark, which keeps the stored watermark and version.

Reads. The incremental delta is read from the source once: it is staged to a
work folder while its row count and maximum cursor are observed, and every
later step (key checks, type checks, the merge) reads the staged copy. The
key snapshot is read after the delta, so a row inserted in between is never
deleted.

Shuffles. Replica rows are never shuffled when the delta and the vanished
keys are small: vanished keys come from a key-only anti-join (replica keys
against source keys, the one large shuffle, of key columns only), are staged
and counted; the stored size of the staged delta and of the vanished keys
decides whether each is broadcast into a map-side pass over the replica or
joined with a shuffle.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.watermark import cursor_text
from tidesync.operators import catalog as cat
from tidesync.operators import history as h
from tidesync.operators.merge import DuplicateKeyError, check_unique_key, deleted_rows, drop_keys, upsert
from tidesync.operators.transform import (
    add_lineage,
    conform_to_replica,
    conform_types,
    evolve_schema,
    incremental_extract,
    normalize_columns,
    type_fit_violations,
)
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog, utc_now
from tidesync.sources.sinks import ReplicaStore, align_to, nullable
from tidesync.sources.tables import LANDED, Catalog, TableRef, folder_bytes, path_exists

# A staged delta (or vanished-key table) of at most this many stored bytes is
# broadcast into a map-side pass over the replica; larger ones are joined with
# a shuffle. Stored Parquet bytes, measured after staging, bound what each
# executor must hold.
BROADCAST_STAGE_BYTES = 64 * 1024 * 1024


class TypeFitError(ValueError):
    """A batch value cannot be stored in the replica's column type."""


@dataclass
class SyncResult:
    """Outcome of one table attempt: the run-log row it appended.

    ``location`` is the replica version written, or None when the attempt
    failed or had nothing to apply (the previous version stays current).
    """

    table: TableRef
    status: str
    log_row: dict
    location: str | None = None
    extra: dict = field(default_factory=dict)


def prepare_batch(source: DataFrame, table: TableRef, synced_at: dt.datetime | None) -> DataFrame:
    """Lower-case names, conform types (complex values to JSON) and add lineage."""
    return add_lineage(
        conform_types(normalize_columns(source)),
        table.source_alias,
        table.source_schema,
        table.source_table,
        synced_at,
    )


def error_text(exc: BaseException) -> str:
    """An exception as one line of text."""
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def log_attempt(
    runlog: RunLog,
    table: TableRef,
    run_id: str,
    mode: str,
    started: dt.datetime,
    status: str,
    *,
    cursor: str | None = None,
    last_value: str | None = None,
    rows_loaded: int = 0,
    rows_deleted: int = 0,
    error: str | None = None,
    location: str | None = None,
    append: bool = True,
) -> dict:
    """Build the run-log row of one table attempt; append it unless told not to."""
    row = {
        "run_id": run_id,
        "source_alias": table.source_alias,
        "source_schema": table.source_schema,
        "source_table": table.source_table,
        "target_table": table.target_table,
        "mode": mode,
        "incremental_column": cursor,
        "last_value": last_value if status == "ok" else None,
        "last_value_column": cursor if (status == "ok" and last_value is not None) else None,
        "started_at": started,
        "finished_at": utc_now(),
        "status": status,
        "rows_loaded": rows_loaded if status == "ok" else 0,
        "rows_deleted": rows_deleted if status == "ok" else 0,
        "error_message": error,
        "location": location if status == "ok" else None,
    }
    return runlog.append([row])[0] if append else row


def log_failure(runlog: RunLog, table: TableRef, run_id: str, mode: str, cursor: str | None, error: str) -> dict:
    """Log a table that cannot be synced at all; its replica and watermark stay."""
    return log_attempt(runlog, table, run_id, mode, utc_now(), "error", cursor=cursor, error=error)


def check_fits(batch: DataFrame, current: DataFrame | None, key: Sequence[str]) -> None:
    """Raise if a value of the batch cannot be stored in the replica's column type."""
    if current is None:
        return
    bad = type_fit_violations(batch, current.schema, key or batch.columns[:1]).limit(1).collect()
    if bad:
        raise TypeFitError(f"value {bad[0]['value']!r} of column {bad[0]['column_name']!r} does not fit the replica type")


def sync_incremental(
    spark: SparkSession,
    source: DataFrame,
    table: TableRef,
    key: Sequence[str],
    cursor: str,
    current: DataFrame | None,
    runlog: RunLog,
    store: ReplicaStore,
    run_id: str,
    synced_at: dt.datetime | None = None,
    stage_root: str | None = None,
    broadcast_bytes: int = BROADCAST_STAGE_BYTES,
    watermark: tuple[str | None] | None = None,
    cap_cursor: bool = False,
) -> SyncResult:
    """Bring one replica up to date from rows above the stored watermark.

    ``source`` is the source table as read (stored column names), ``key`` the
    lower-cased merge key, ``cursor`` the stored cursor name and ``current``
    the current replica version (None when none exists yet: the first load
    copies every row, NULL cursors included). The delta is upserted; replica
    keys gone from the source are removed; new source columns are added. A
    repeated or NULL delta key, or a value that does not fit the replica's
    type, fails the table and leaves the replica unchanged. ``watermark``,
    when given as a one-element tuple, is the stored watermark already looked
    up by the caller (for many tables at once); otherwise it is read from the
    run log. With ``cap_cursor`` the source's maximum cursor is read first
    (one aggregate, pushed to a database source) and the delta is capped at
    it, for sources read as parallel ranges without a shared snapshot.
    """
    ensure_utc(spark)
    started = utc_now()
    key = [k.lower() for k in key]
    try:
        if watermark is not None:
            previous = watermark[0]
        else:
            previous, _ = h.watermark_state(
                runlog.read(), table.source_alias, table.source_schema, table.source_table, column=cursor
            )
        if current is None:
            previous = None
        cursor_type = source.schema[cursor].dataType
        upper = None
        if cap_cursor:
            upper = source.agg(cursor_text(F.max(F.col(f"`{cursor}`")), cursor_type)).first()[0]
        delta_src = incremental_extract(source, cursor, previous, upper)
        batch = prepare_batch(delta_src, table, synced_at)

        stage = f"{stage_root or new_work_dir(spark, 'stage')}/delta"
        seen = Observation("delta")
        batch.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            cursor_text(F.max(F.col(f"`{cursor.lower()}`")), cursor_type).alias("max_cursor"),
        ).write.mode("errorifexists").parquet(stage)
        metrics = seen.get
        rows_loaded = int(metrics["rows"])
        new_value = metrics["max_cursor"] if metrics["max_cursor"] is not None else previous
        staged = spark.read.parquet(stage)

        if key and check_unique_key(staged, key).limit(1).count() > 0:
            raise DuplicateKeyError(f"key {key} repeats or is NULL in the delta")
        check_fits(staged, current, key)

        rows_deleted = 0
        if current is None:
            final = staged
        else:
            target = evolve_schema(current, staged.schema)
            delta = conform_to_replica(staged, target.schema)
            merged = upsert(target, delta, key, broadcast_delta=folder_bytes(spark, stage) <= broadcast_bytes)
            if key:
                # Vanished keys: a key-only anti-join (only key columns are
                # shuffled), staged once so it is counted and reused.
                keys = source.select(*[F.col(f"`{c}`").alias(c.lower()) for c in source.columns if c.lower() in key])
                vanished_path = f"{stage.rsplit('/', 1)[0]}/vanished"
                gone = Observation("vanished")
                deleted_rows(current.select(*[F.col(f"`{k}`") for k in key]), keys, key).observe(
                    gone, F.count(F.lit(1)).alias("rows")
                ).write.mode("errorifexists").parquet(vanished_path)
                vanished = spark.read.parquet(vanished_path)
                rows_deleted = int(gone.get["rows"])
                if rows_deleted:
                    merged = drop_keys(merged, vanished, key, broadcast_keys=folder_bytes(spark, vanished_path) <= broadcast_bytes)
            final = merged
        unchanged = (
            current is not None
            and rows_loaded == 0
            and rows_deleted == 0
            and {c.lower() for c in staged.columns} <= {c.lower() for c in current.columns}
        )
        # Nothing to apply: no version is written (the log row's location is
        # NULL and the current version stays current).
        location = None if unchanged else store.write_version(final, table.target_table)
        row = log_attempt(
            runlog, table, run_id, "incremental", started, "ok",
            cursor=cursor, last_value=new_value, rows_loaded=rows_loaded,
            rows_deleted=rows_deleted, location=location,
        )
        return SyncResult(table, "ok", row, location)
    except Exception as exc:
        row = log_attempt(runlog, table, run_id, "incremental", started, "error", cursor=cursor, error=error_text(exc))
        return SyncResult(table, "error", row)


def sync_full_refresh(
    spark: SparkSession,
    source: DataFrame,
    table: TableRef,
    current: DataFrame | None,
    runlog: RunLog,
    store: ReplicaStore,
    run_id: str,
    synced_at: dt.datetime | None = None,
    key: Sequence[str] = (),
) -> SyncResult:
    """Replace a replica with the current source rows, restamping every row.

    Duplicates survive. Replica columns the source no longer has stay, NULL
    on every row; values are cast onto the replica's existing types and a
    value that does not fit fails the table cleanly. No watermark is stored,
    so the previous one stays in force.
    """
    ensure_utc(spark)
    started = utc_now()
    try:
        batch = prepare_batch(source, table, synced_at)
        check_fits(batch, current, [k.lower() for k in key])
        if current is not None:
            target_schema = nullable(evolve_schema(current, batch.schema).schema)
            batch = align_to(conform_to_replica(batch, target_schema), target_schema)
        seen = Observation("written")
        location = store.write_version(batch.observe(seen, F.count(F.lit(1)).alias("rows")), table.target_table)
        row = log_attempt(
            runlog, table, run_id, "full_refresh", started, "ok",
            rows_loaded=int(seen.get["rows"]), location=location,
        )
        return SyncResult(table, "ok", row, location)
    except Exception as exc:
        row = log_attempt(runlog, table, run_id, "full_refresh", started, "error", error=error_text(exc))
        return SyncResult(table, "error", row)


SourceResolver = Callable[[TableRef], DataFrame]


def stored_replica(spark: SparkSession, location: str | None) -> DataFrame | None:
    """The replica version at ``location``; None when there is none to read.

    A table without a readable version is loaded as a first load: every
    source row is copied into a new version, so a lost version is rebuilt
    rather than patched with only the rows above the watermark.
    """
    if location is None or not path_exists(spark, location):
        return None
    return spark.read.parquet(location).drop(LANDED)


def sync_sources(
    spark: SparkSession,
    catalog_tables: Catalog,
    read_source: SourceResolver,
    runlog: RunLog,
    store: ReplicaStore,
    run_id: str,
    exclusions: Sequence[str] = (),
    source: str | None = None,
    schema: str | None = None,
    candidates: Sequence[str] = cat.DEFAULT_CURSOR_CANDIDATES,
    fallback: bool = True,
    current_replica: Callable[[TableRef, str | None], DataFrame | None] | None = None,
    synced_at: dt.datetime | None = None,
    parallelism: int = 4,
) -> list[SyncResult]:
    """Replicate every discovered table of the active sources under one run id.

    The manifest (one row per table) is planned with Spark and brought to the
    driver; each table then runs as its own Spark job, several at a time on
    the same session. A failing table, including one the planner marks as an
    error (no cursor with the fallback off, a shared target name), logs an
    error row and never stops the others.

    ``catalog_tables`` is a :class:`tidesync.sources.tables.Catalog`;
    ``read_source`` returns a table's source DataFrame; ``current_replica``
    maps a table and its stored location to the current replica (by default
    :func:`stored_replica`).
    """
    ensure_utc(spark)
    c = catalog_tables
    found = cat.discover_tables(c.config, c.tables, exclusions, source, schema)
    planned = cat.plan_modes(cat.table_profile(found, c.columns, c.constraints, c.key_columns, candidates), fallback)
    collisions = cat.target_name_collisions(found).select(F.col("target_table"), F.lit(True).alias("collides"))
    runs = runlog.read()
    ids = ["source_alias", "table_schema", "table_name"]
    state = h.fold_state(runs).select(
        F.col("source_alias"), F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"),
        F.col("location").alias("state_location"),
    )
    # Every table's stored watermark per cursor column, folded once for the run.
    marks = (
        runs.where(F.col("last_value").isNotNull())
        .groupBy(
            "source_alias",
            F.col("source_schema").alias("table_schema"),
            F.col("source_table").alias("table_name"),
            F.col("last_value_column").alias("incremental_column"),
        )
        .agg(F.max_by("last_value", F.col("seq")).alias("stored_watermark"))
    )
    manifest = (
        planned.join(collisions, "target_table", "left")
        .join(state, ids, "left")
        .join(marks, [*ids, "incremental_column"], "left")
        .select(*ids, "mode", "incremental_column", "merge_key", "collides", "state_location", "stored_watermark")
        .collect()
    )

    def read_current(ref: TableRef, location: str | None) -> DataFrame | None:
        if current_replica is not None:
            return current_replica(ref, location)
        return stored_replica(spark, location)

    def run_one(row) -> SyncResult:
        ref = TableRef(row["source_alias"], row["table_schema"], row["table_name"])
        mode = row["mode"]
        started = utc_now()
        try:
            if row["collides"]:
                raise ValueError(f"target name {ref.target_table!r} is shared with another table")
            if mode == "error":
                raise ValueError("no cursor column and the full-refresh fallback is off")
            src = read_source(ref)
            cur = read_current(ref, row["state_location"])
        except Exception as exc:
            # Failed before any work: nothing to publish, so the row is
            # appended with the run's other such rows in one write.
            pending = log_attempt(runlog, ref, run_id, "full_refresh" if mode != "incremental" else "incremental", started,
                           "error", cursor=row["incremental_column"], error=error_text(exc), append=False)
            return SyncResult(ref, "error", pending, extra={"pending": True})
        if mode == "incremental":
            return sync_incremental(
                spark, src, ref, list(row["merge_key"]), row["incremental_column"], cur, runlog, store, run_id, synced_at,
                watermark=(row["stored_watermark"],),
            )
        return sync_full_refresh(spark, src, ref, cur, runlog, store, run_id, synced_at, list(row["merge_key"]))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run_one, manifest))
    pending = [r for r in results if r.extra.get("pending")]
    if pending:
        for r, written in zip(pending, runlog.append([r.log_row for r in pending])):
            r.log_row = written
            r.extra.pop("pending")
    return results


def results_frame(spark: SparkSession, runlog: RunLog, results: Sequence[SyncResult]) -> DataFrame:
    """The run-log rows appended by ``results``, read back from the log."""
    return runlog.rows([r.log_row["seq"] for r in results])
