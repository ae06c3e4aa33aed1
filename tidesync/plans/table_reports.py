"""Jobs and reports over all replicated tables at once.

The folder holds the rows of most source tables and of their replicas in one
table each (``source_rows``, ``replica_rows``), with values as text. The invoices
and settings of ``billing.public`` have typed tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import text_rows
from tidesync.operators import transform as tr
from tidesync.operators.catalog import TABLE_ID
from tidesync.plans import sync as jobs
from tidesync.plans.catalog_reports import DEFAULT_EXCLUSIONS
from tidesync.plans.invoice_reports import COMPARED, INVOICES, RUN_TIME, SETTINGS
from tidesync.plans.many_tables import plan_run, sync_tables
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import read_catalog, read_table, table_path

RUN_ID = "scheduled__2026-06-15T10:00:00+00:00"


def _plan(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return plan_run(read_catalog(spark, folder), read_table(spark, folder, "sync_runs"), DEFAULT_EXCLUSIONS)


def _id(table: jobs.TableRef) -> tuple[str, str, str]:
    return table.source_alias, table.source_schema, table.source_table


def _is(*tables: jobs.TableRef):
    return F.struct(*TABLE_ID).isin(*[F.struct(*map(F.lit, _id(t))) for t in tables])


def sync_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate every discovered table of every active source; what the run did with each."""
    return run_of_all_tables(spark, folder).select(
        "source_alias", "source_schema", "source_table", "target_table", "mode", "incremental_column", "last_value", "status", "rows_loaded", "rows_deleted"
    )


def run_of_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate every discovered table under one run id and return the run's log rows.

    Tables kept as text rows are synced together. The two typed tables run as
    jobs of their own, under the same run id.
    """
    work = new_work_dir(spark, "run")
    _plan(spark, folder).write.parquet(f"{work}/plan")  # read by every step of the run
    plan = spark.read.parquet(f"{work}/plan")
    log = RunLog(spark, f"{work}/sync_runs", history=[table_path(folder, "sync_runs")])
    store = ReplicaStore(f"{work}/replicas")
    typed = {(r["source_alias"], r["table_schema"], r["table_name"]): r for r in plan.where(_is(INVOICES, SETTINGS)).collect()}
    for table in (INVOICES, SETTINGS):
        row = typed.get(_id(table))
        if row is None:
            continue
        source = read_table(spark, folder, table.source_table)
        current = read_table(spark, folder, "invoices_replica") if table == INVOICES else None
        if row["problem"]:
            jobs.log_failure(log, table, RUN_ID, row["mode"], row["incremental_column"], row["problem"])
        elif row["mode"] == "incremental":
            jobs.sync_incremental(
                spark, source, table, row["merge_key"], row["incremental_column"], current, log, store, RUN_ID, RUN_TIME,
                watermark=(row["last_value"],), cap_cursor=True,
            )
        else:
            jobs.sync_full_refresh(spark, source, table, current, log, store, RUN_ID, RUN_TIME, row["merge_key"])
    rest = plan.where(~_is(INVOICES, SETTINGS))
    sync_tables(spark, rest, read_table(spark, folder, "source_rows"), read_table(spark, folder, "replica_rows"), log, store, RUN_ID, RUN_TIME)
    return RunLog(spark, f"{work}/sync_runs").read()


def watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each incremental table's watermark trails the newest row of its source."""
    plan = _plan(spark, folder).where("mode = 'incremental'")
    invoices = text_rows.as_text_rows(read_table(spark, folder, "invoices"), *_id(INVOICES), columns=["updated_at"])
    others = read_table(spark, folder, "source_rows").select(*invoices.columns).where(~_is(INVOICES))
    return text_rows.watermark_lag(plan, others.union(invoices))


def infer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that could serve as merge key of tables that declare none."""
    return text_rows.infer_keys(_plan(spark, folder).where("size(merge_key) = 0"), read_table(spark, folder, "source_rows"))


def verify_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, how many rows of source and replica have no equal on the other side."""
    plan = _plan(spark, folder).where("size(array_distinct(source_names)) = size(source_names)")
    columns = ["id", *COMPARED]
    # Totals compare by value, so both sides are written with the scale of the source.
    invoices = tr.conform_types(tr.normalize_columns(read_table(spark, folder, "invoices")))
    replica = read_table(spark, folder, "invoices_replica").withColumn("total", F.col("total").cast(invoices.schema["total"].dataType))
    settings = text_rows.as_text_rows(read_table(spark, folder, "app_settings"), *_id(SETTINGS))
    typed = [text_rows.as_text_rows(df, *_id(INVOICES), columns=columns) for df in (invoices, replica)]
    of_others = [read_table(spark, folder, name).where(~_is(INVOICES, SETTINGS)).select(*settings.columns) for name in ("source_rows", "replica_rows")]
    return text_rows.compare_tables(plan, of_others[0].union(typed[0]).union(settings), of_others[1].union(typed[1]))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of every replica holds."""
    ensure_utc(spark)
    replica = read_table(spark, folder, "invoices_replica")
    invoices = text_rows.as_text_rows(replica.drop(*tr.LINEAGE_COLUMNS), *_id(INVOICES))
    return text_rows.profile_columns(read_table(spark, folder, "replica_rows").select(*invoices.columns).union(invoices))
