"""Jobs and checks for one replicated table, ``billing.public.invoices``.

The folder holds the source extract (``invoices``), its replica after the last
good sync (``invoices_replica``), the run log (``sync_runs``) and the cursorless
settings table (``app_settings``). Jobs that write take a fresh folder under the
session's checkpoint folder for replica versions, stages and their own run-log
appends; the stored run log is read as earlier history and never modified.

The key is ``id`` and the cursor ``updated_at``. The stored watermark ``W`` is
the ``last_value`` of the table's highest-seq run whose watermark came from
``updated_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.values import differs
from tidesync.functions.watermark import watermark_literal
from tidesync.operators import history as h
from tidesync.operators import merge as m
from tidesync.operators import transform as tr
from tidesync.operators.sampling import key_drawn, partition_bounds
from tidesync.plans import repair
from tidesync.plans import sync as jobs
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources import sinks
from tidesync.sources.runlog import RunLog
from tidesync.sources.tables import read_table, table_path

UTC = dt.timezone.utc
INVOICES = jobs.TableRef("billing", "public", "invoices")
SETTINGS = jobs.TableRef("billing", "public", "app_settings")
KEY = ["id"]
CURSOR = "updated_at"
# Load time stamped on rows by the jobs below.
RUN_TIME = dt.datetime(2026, 6, 15, 10, 0, 0, tzinfo=UTC)
# Watermark of the replica's last good sync; the fixed delta of the merge demos.
REPLICA_WATERMARK = "2026-06-01 00:00:00"
# Run id of the manual run recorded by log_runs.
MANUAL_RUN_ID = "manual_0a1b2c3d4e5f"
# Sampling probability and seed of sample_reconcile.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20260615
# Columns compared between source and replica (source Number as number,
# tags as JSON text, totals by value).
COMPARED = ["number", "customer_id", "status", "total", "issued_on", "notes", "tags", "created_at", "updated_at"]
MISSED_COMPARED = ["number", "customer_id", "status", "total", "issued_on", "notes", "tags", "updated_at"]


def _source(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "invoices")


def _replica(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "invoices_replica")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sync_runs")


def stored_watermark(spark: SparkSession, folder: str) -> str | None:
    """W: the invoices watermark from the stored run log (one row to the driver)."""
    return h.watermark_state(_runs(spark, folder), *_ref(INVOICES), column=CURSOR)[0]


def _ref(t: jobs.TableRef) -> tuple[str, str, str]:
    return t.source_alias, t.source_schema, t.source_table


def _delta(source: DataFrame, watermark: str | None) -> DataFrame:
    return tr.incremental_extract(source, CURSOR, watermark)


def _conformed(df: DataFrame, replica_schema: T.StructType) -> DataFrame:
    """Lower-cased names, tags as JSON text, values on the replica's types."""
    return tr.conform_to_replica(tr.conform_types(tr.normalize_columns(df)), replica_schema)


def _fresh_log(spark: SparkSession, folder: str, work: str) -> RunLog:
    return RunLog(spark, f"{work}/sync_runs", history=[table_path(folder, "sync_runs")])


# -- scans ---------------------------------------------------------------


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole source table with its stored schema, unfiltered."""
    return _source(spark, folder)


def scan_pushdown(spark: SparkSession, folder: str) -> DataFrame:
    """Key and cursor of rows above the replica watermark; filter and columns pushed to the scan."""
    src = _source(spark, folder)
    return src.where(F.col(CURSOR) > watermark_literal(REPLICA_WATERMARK, src.schema[CURSOR].dataType)).select(
        "id", CURSOR
    )


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every id now in the source, read from the key column only."""
    return tr.distinct_keys(_source(spark, folder), KEY)


def read_partition_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen id ranges of about equal rows for a parallel read."""
    return partition_bounds(_source(spark, folder), "id", 16)


# -- batch transforms ------------------------------------------------------


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The source with lower-cased column names."""
    return tr.normalize_columns(_source(spark, folder))


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The source with load time and origin columns appended."""
    return tr.add_lineage(_source(spark, folder), *_ref(INVOICES), RUN_TIME)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """The source on replica types: tags as JSON text, other types kept."""
    return tr.conform_types(_source(spark, folder))


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows above the stored watermark, or all rows without usable state.

    State is the highest-seq run with a watermark; it is usable only when that
    watermark came from the cursor in use.
    """
    value, column = h.watermark_state(_runs(spark, folder), *_ref(INVOICES))
    usable = value if column == CURSOR else None
    return _delta(_source(spark, folder), usable)


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The new watermark text after extracting the delta above W."""
    w = stored_watermark(spark, folder)
    return tr.high_watermark(_delta(_source(spark, folder), w), CURSOR, w)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The replica widened with the source's new columns."""
    return tr.evolve_schema(_replica(spark, folder), tr.normalize_columns(_source(spark, folder)).schema)


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, dropped or retyped between source and replica."""
    src = tr.normalize_columns(_source(spark, folder)).schema
    rep = _replica(spark, folder).schema
    return tr.schema_diff(spark, src, rep, exclude=tr.LINEAGE_COLUMNS)


def type_fit_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Source values the replica's column types cannot hold."""
    return tr.type_fit_violations(_source(spark, folder), _replica(spark, folder).schema, KEY)


# -- merge building blocks -------------------------------------------------


def _demo_delta(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    replica = _replica(spark, folder)
    delta = _conformed(_delta(_source(spark, folder), REPLICA_WATERMARK), replica.schema)
    return replica, delta


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The replica with the delta above the replica watermark merged in by id."""
    replica, delta = _demo_delta(spark, folder)
    if m.check_unique_key(delta, KEY).limit(1).count() > 0:
        raise m.DuplicateKeyError("the delta repeats a key")
    return m.upsert(replica, delta, KEY, broadcast_delta=False)


def insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Replica ids plus the delta's ids they lack (an all-key table)."""
    target = _replica(spark, folder).select("id")
    batch = _delta(_source(spark, folder), REPLICA_WATERMARK).select("id")
    return m.insert_missing(target, batch)


def propagate_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Replica rows whose id still exists in the source."""
    return m.propagate_deletes(_replica(spark, folder), _source(spark, folder).select("id"), KEY)


def _sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One aggregate over one join of source and replica ids: every count of a sync."""
    w = stored_watermark(spark, folder)
    src = _source(spark, folder)
    cursor_type = src.schema[CURSOR].dataType
    in_delta = (F.col(CURSOR) > watermark_literal(w, cursor_type)) if w is not None else F.lit(True)
    s = src.select("id", CURSOR, in_delta.alias("in_delta"), F.lit(True).alias("in_source"))
    r = _replica(spark, folder).select("id", F.lit(True).alias("in_replica"))
    j = s.join(r, "id", "full_outer")
    d, rep, srcp = F.coalesce("in_delta", F.lit(False)), F.col("in_replica").isNotNull(), F.col("in_source").isNotNull()
    return j.agg(
        F.count_if(d).alias("rows_loaded"),
        F.count_if(d & rep).alias("rows_updated"),
        F.count_if(d & ~rep).alias("rows_inserted"),
        F.count_if(rep & ~srcp).alias("rows_deleted"),
        F.count_if(rep).alias("replica_rows"),
        F.max(F.when(d, F.col(CURSOR))).alias("max_cursor"),
    ).withColumn("previous", F.lit(w).cast("string"))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded and rows deleted by one incremental sync."""
    return _sync_counts(spark, folder).select("rows_loaded", "rows_deleted")


def sync_delta_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """What one incremental sync does: read, updated, inserted, deleted, final size, watermark."""
    from tidesync.functions.watermark import cursor_text

    c = _sync_counts(spark, folder)
    return c.select(
        "rows_loaded",
        "rows_updated",
        "rows_inserted",
        "rows_deleted",
        (F.col("replica_rows") - F.col("rows_deleted") + F.col("rows_inserted")).alias("rows_final"),
        F.coalesce(cursor_text(F.col("max_cursor"), T.TimestampType()), F.col("previous")).alias("new_watermark"),
    )


def staged_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one incremental sync for a database target; list what was staged.

    The upsert stage holds the full conformed, stamped rows above W; the key
    stage holds replica ids gone from the source. Both are bulk-written to a
    fresh stage folder (a database target would take them through
    ``sinks.stage_tables`` and apply them with ``jdbc.apply_stages``). The
    result lists each staged id with its action, read back from the stages.
    """
    w = stored_watermark(spark, folder)
    src = _source(spark, folder)
    replica = _replica(spark, folder)
    delta = tr.add_lineage(_conformed(_delta(src, w), replica.schema), *_ref(INVOICES), RUN_TIME)
    upserts, deletes = m.staged_changes(src, replica, KEY, delta)
    stage = new_work_dir(spark, "stage")
    upserts.write.parquet(f"{stage}/rows")
    deletes.write.parquet(f"{stage}/keys")
    return (
        spark.read.parquet(f"{stage}/rows").select("id", F.lit("upsert").alias("action"))
        .unionByName(spark.read.parquet(f"{stage}/keys").select("id", F.lit("delete").alias("action")))
    )


# -- comparisons -------------------------------------------------------------


def _source_as_replica(spark: SparkSession, folder: str) -> DataFrame:
    return tr.conform_types(tr.normalize_columns(_source(spark, folder)))


def reconcile_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Every id missing from, extra in, or different in the replica."""
    return m.compare_rows(_source_as_replica(spark, folder), _replica(spark, folder), KEY, COMPARED)


def missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows a strict-watermark sync never loads although the replica differs."""
    w = stored_watermark(spark, folder)
    src = _source_as_replica(spark, folder)
    wl = watermark_literal(w, src.schema[CURSOR].dataType) if w is not None else None
    stale = F.col(CURSOR).isNull() if wl is None else (F.col(CURSOR).isNull() | (F.col(CURSOR) <= wl))
    cand = src.where(stale).select("id", *[F.col(c).alias(f"s_{c}") for c in MISSED_COMPARED])
    rep = _replica(spark, folder).select("id", F.lit(True).alias("in_replica"), *[F.col(c).alias(f"r_{c}") for c in MISSED_COMPARED])
    j = cand.join(rep, "id", "left")
    any_diff = F.lit(False)
    for c in MISSED_COMPARED:
        any_diff = any_diff | differs(F.col(f"s_{c}"), F.col(f"r_{c}"))
    in_rep = F.col("in_replica").isNotNull()
    reason = (
        F.when(F.col(f"s_{CURSOR}").isNull(), "null_cursor")
        .when(F.col(f"s_{CURSOR}") == wl if wl is not None else F.lit(False), "at_watermark")
        .otherwise("below_watermark")
    )
    return j.where(~in_rep | any_diff).select("id", reason.alias("reason"), in_rep.alias("in_replica"))


def sample_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of replica rows that no longer match the source, from a 5% sample of ids.

    Ids are drawn by a seeded hash, so the same draw filters the source before
    the join and only about 5% of each side is shuffled.
    """
    drawn = key_drawn(F.col("id"), SAMPLE_FRACTION, SAMPLE_SEED)
    src = (
        _source_as_replica(spark, folder)
        .where(drawn)
        .select("id", *[F.col(c).alias(f"s_{c}") for c in COMPARED])
        .withColumn("in_source", F.lit(True))
    )
    sampled = _replica(spark, folder).where(drawn).select("id", *COMPARED)
    j = sampled.join(src, "id", "left")
    any_diff = F.lit(False)
    for c in COMPARED:
        any_diff = any_diff | differs(F.col(c), F.col(f"s_{c}"))
    bad = F.col("in_source").isNull() | any_diff
    return j.agg(F.count("*").alias("sampled"), F.count_if(bad).alias("mismatched")).select(
        "sampled",
        "mismatched",
        F.when(F.col("sampled") > 0, F.col("mismatched") / F.col("sampled")).cast("double").alias("mismatch_rate"),
    )


# -- jobs that write ---------------------------------------------------------


def create_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Create a missing replica from an empty batch's schema and read it back."""
    ensure_utc(spark)
    batch = read_table(spark, folder, "app_settings").where(F.col("setting_key") == "no.such.key")
    batch = tr.add_lineage(batch, *_ref(SETTINGS), RUN_TIME)
    path = f"{new_work_dir(spark, 'replica')}/{SETTINGS.target_table}"
    sinks.create_replica(batch, path)
    sinks.create_replica(batch, path)
    return spark.read.parquet(path)


def write_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the replica's rows with the stamped delta as a new version; read it back."""
    replica, delta = _demo_delta(spark, folder)
    batch = tr.add_lineage(delta, *_ref(INVOICES), RUN_TIME)
    store = sinks.ReplicaStore(new_work_dir(spark, "replicas"))
    location, schema = sinks.write_overwrite(replica, batch, store, INVOICES.target_table)
    return sinks.read_replica(spark, location, schema)


def _current_or_unchanged(spark: SparkSession, result: jobs.SyncResult, current: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """The version the job wrote, else the current replica (failed or nothing to apply)."""
    if result.location is not None:
        return spark.read.parquet(result.location)
    return tr.evolve_schema(current, batch_schema)


def sync_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental sync of invoices onto its replica; the new replica version."""
    ensure_utc(spark)
    work = new_work_dir(spark, "sync")
    src, current = _source(spark, folder), _replica(spark, folder)
    result = jobs.sync_incremental(
        spark, src, INVOICES, KEY, CURSOR, current, _fresh_log(spark, folder, work),
        sinks.ReplicaStore(f"{work}/replicas"), MANUAL_RUN_ID, RUN_TIME, stage_root=f"{work}/stage",
    )
    return _current_or_unchanged(spark, result, current, tr.normalize_columns(src).schema)


def bootstrap_replica(spark: SparkSession, folder: str) -> DataFrame:
    """First load of invoices with no state and no replica: every row copied."""
    ensure_utc(spark)
    work = new_work_dir(spark, "bootstrap")
    log = RunLog(spark, f"{work}/sync_runs")
    result = jobs.sync_incremental(
        spark, _source(spark, folder), INVOICES, KEY, CURSOR, None, log,
        sinks.ReplicaStore(f"{work}/replicas"), MANUAL_RUN_ID, RUN_TIME, stage_root=f"{work}/stage",
    )
    if result.status != "ok":
        raise RuntimeError(result.log_row["error_message"])
    return spark.read.parquet(result.location)


def sync_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the cursorless settings table; the new replica version."""
    ensure_utc(spark)
    work = new_work_dir(spark, "refresh")
    result = jobs.sync_full_refresh(
        spark, read_table(spark, folder, "app_settings"), SETTINGS, None, _fresh_log(spark, folder, work),
        sinks.ReplicaStore(f"{work}/replicas"), MANUAL_RUN_ID, RUN_TIME, key=["setting_key"],
    )
    if result.status != "ok":
        raise RuntimeError(result.log_row["error_message"])
    return spark.read.parquet(result.location)


def sync_full_refresh_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of invoices onto the replica's types; unchanged replica if a value does not fit."""
    ensure_utc(spark)
    work = new_work_dir(spark, "refresh")
    src, current = _source(spark, folder), _replica(spark, folder)
    result = jobs.sync_full_refresh(
        spark, src, INVOICES, current, _fresh_log(spark, folder, work),
        sinks.ReplicaStore(f"{work}/replicas"), MANUAL_RUN_ID, RUN_TIME, key=KEY,
    )
    return _current_or_unchanged(spark, result, current, tr.normalize_columns(src).schema)


def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The two run-log rows a manual run of invoices and app_settings appends."""
    ensure_utc(spark)
    work = new_work_dir(spark, "manual")
    log = _fresh_log(spark, folder, work)
    store = sinks.ReplicaStore(f"{work}/replicas")
    first = jobs.sync_incremental(
        spark, _source(spark, folder), INVOICES, KEY, CURSOR, _replica(spark, folder), log, store,
        MANUAL_RUN_ID, RUN_TIME, stage_root=f"{work}/stage",
    )
    second = jobs.sync_full_refresh(
        spark, read_table(spark, folder, "app_settings"), SETTINGS, None, log, store, MANUAL_RUN_ID, RUN_TIME,
        key=["setting_key"],
    )
    return jobs.results_frame(spark, log, [first, second]).select(
        "source_alias", "source_schema", "source_table", "run_id", "target_table", "mode",
        "incremental_column", "last_value", "last_value_column", "status", "rows_loaded",
        "rows_deleted", "error_message",
    )


def repair_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice replica once it matches its source again, apart from values that do not fit."""
    ensure_utc(spark)
    work = new_work_dir(spark, "repair")
    src, current = _source(spark, folder), _replica(spark, folder)
    result = repair.repair_replica(
        spark, src, INVOICES, KEY, COMPARED, current, _fresh_log(spark, folder, work), sinks.ReplicaStore(f"{work}/replicas"),
        MANUAL_RUN_ID, f"{work}/quarantine", RUN_TIME,
    )
    if result.status != "ok":
        raise RuntimeError(result.log_row["error_message"])
    return _current_or_unchanged(spark, result, current, tr.normalize_columns(src).schema)
