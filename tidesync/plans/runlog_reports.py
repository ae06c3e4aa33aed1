"""Reports over the stored run log (``sync_runs``) and source configuration.

Each function takes the session and the folder holding the tables and
returns one report. Report parameters (moments, run ids, retention) are
module constants that callers can override through the operator functions
in :mod:`tidesync.operators.history`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidesync.operators import catalog as cat
from tidesync.operators import history as h
from tidesync.plans.catalog_reports import DEFAULT_EXCLUSIONS
from tidesync.session import ensure_utc
from tidesync.sources.tables import read_catalog, read_table

UTC = dt.timezone.utc
# The moment reports call "now", and the past moment of the as-of reports.
REPORT_NOW = dt.datetime(2026, 6, 15, 10, 0, 0, tzinfo=UTC)
AS_OF = dt.datetime(2026, 6, 12, 0, 0, 0, tzinfo=UTC)
# Replica versions are kept this long after they stop being current.
RETENTION = dt.timedelta(hours=24)
# The scheduled run summarised by run_summary.
SUMMARY_RUN_ID = "scheduled__2026-06-15T09:00:00+00:00"
# The week of hourly schedule slots checked by missed_schedule_slots.
FIRST_SLOT = dt.datetime(2026, 6, 8, 10, 0, 0, tzinfo=UTC)
LAST_SLOT = dt.datetime(2026, 6, 15, 9, 0, 0, tzinfo=UTC)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "sync_runs")


def fold_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current sync state of every table in the run log."""
    return h.fold_state(_runs(spark, folder))


def state_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-column state report, ordered by alias, schema and table."""
    return h.state_report(h.fold_state(_runs(spark, folder)))


def lookup_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each planned table with its stored mode, cursor and watermark."""
    runs = _runs(spark, folder)
    c = read_catalog(spark, folder)
    found = cat.discover_tables(c.config, c.tables, DEFAULT_EXCLUSIONS)
    manifest = cat.sync_manifest(found, c.columns, c.constraints, c.key_columns)
    return h.lookup_state(manifest, h.fold_state(runs))


def plan_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Planned tables whose mode or cursor differs from the stored state."""
    runs = _runs(spark, folder)
    c = read_catalog(spark, folder)
    found = cat.discover_tables(c.config, c.tables, DEFAULT_EXCLUSIONS)
    manifest = cat.sync_manifest(found, c.columns, c.constraints, c.key_columns)
    return h.plan_drift(manifest, h.fold_state(runs))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest runs."""
    return h.recent_runs(_runs(spark, folder), 50)


def state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every table's state as it stood at the as-of moment."""
    return h.state_as_of(_runs(spark, folder), AS_OF)


def longest_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest unbroken run of failures of every table that ever failed."""
    return h.longest_failure_streaks(_runs(spark, folder))


def recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each failure streak lasted until the next successful run."""
    return h.recovery_times(_runs(spark, folder))


def cursor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs where a table's cursor column changed."""
    return h.cursor_changes(_runs(spark, folder))


def watermark_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose watermark went backwards in the cursor's own type."""
    return h.watermark_regressions(_runs(spark, folder))


def retry_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose latest run failed, with what a retry needs."""
    return h.retry_failed(_runs(spark, folder))


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Time since each table's last successful sync."""
    return h.table_freshness(_runs(spark, folder), REPORT_NOW)


def missed_schedule_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly slots in which a scheduled source ran nothing."""
    return h.missed_schedule_slots(_runs(spark, folder), FIRST_SLOT, LAST_SLOT)


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of overlapping runs of the same table."""
    return h.overlapping_runs(_runs(spark, folder))


def daily_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and rows per source and day."""
    return h.daily_load_volume(_runs(spark, folder))


def slowest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The five slowest runs of each source."""
    return h.slowest_runs(_runs(spark, folder), 5)


def error_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs grouped by error signature."""
    return h.error_digest(_runs(spark, folder))


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental runs that loaded far more rows than their recent history."""
    return h.load_anomalies(_runs(spark, folder))


def table_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts, outcomes, rows and durations per table."""
    return h.table_run_stats(_runs(spark, folder))


def rows_loaded_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with its table's running total of rows loaded."""
    return h.rows_loaded_running_total(_runs(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of one scheduled run per active source."""
    return h.run_summary(_runs(spark, folder), read_table(spark, folder, "source_config"), SUMMARY_RUN_ID)


def replica_version_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The replica version of each table that was current at the as-of moment."""
    return h.replica_version_as_of(_runs(spark, folder), AS_OF)


def obsolete_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Replica versions past retention that are no longer current."""
    return h.obsolete_versions(_runs(spark, folder), REPORT_NOW, RETENTION)


def approx_tables_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tables attempted per source and day."""
    return h.approx_tables_per_day(_runs(spark, folder))


def run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate run-duration percentiles per source."""
    return h.run_duration_quantiles(_runs(spark, folder))


def orphaned_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Stored replicas that no run updates any more, and why."""
    c = read_catalog(spark, folder)
    found = cat.discover_tables(c.config, c.tables, DEFAULT_EXCLUSIONS)
    return cat.orphaned_replicas(h.fold_state(_runs(spark, folder)), c.config, c.tables, found)


def plan_parallel_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's tables, divided among four workers by expected run time."""
    c = read_catalog(spark, folder)
    found = cat.discover_tables(c.config, c.tables, DEFAULT_EXCLUSIONS)
    return h.plan_parallel_sync(found, _runs(spark, folder), 4)
