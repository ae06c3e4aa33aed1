"""Physical plans: filters and column lists reach the scan; no Python runs in a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidesync.operators import text_rows
from tidesync.plans import catalog_reports, changefeed_reports, invoice_reports, runlog_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_and_columns_are_pushed(spark, sf001):
    text = plan_text(invoice_reports.scan_pushdown(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in text
    assert "ReadSchema: struct<id:bigint,updated_at:timestamp>" in text


def test_incremental_extract_pushes_the_typed_watermark(spark, sf001):
    text = plan_text(invoice_reports.incremental_extract(spark, sf001))
    assert "GreaterThan(updated_at,2026-06-01 00:00:00.0)" in text


def test_key_scan_reads_only_the_key(spark, sf001):
    text = plan_text(invoice_reports.distinct_keys(spark, sf001))
    assert "ReadSchema: struct<id:bigint>" in text


def test_column_pruning_in_run_log_reports(spark, sf001):
    text = plan_text(runlog_reports.cursor_changes(spark, sf001))
    assert "error_message" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "report",
    [
        catalog_reports.sync_manifest,
        changefeed_reports.compact_changes,
        changefeed_reports.stale_changes,
        invoice_reports.reconcile_replica,
        invoice_reports.upsert,
        runlog_reports.longest_failure_streaks,
        runlog_reports.overlapping_runs,
    ],
)
def test_no_python_in_plans(spark, sf001, report):
    text = plan_text(report(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_incremental_sync_never_shuffles_replica_rows(spark, sf001, monkeypatch):
    from tidesync.sources import sinks

    captured = {}
    original = sinks.ReplicaStore.write_version

    def capture(self, df, target_table):
        captured["plan"] = plan_text(df)
        return original(self, df, target_table)

    monkeypatch.setattr(sinks.ReplicaStore, "write_version", capture)
    invoice_reports.sync_incremental(spark, sf001).count()
    text = captured["plan"]
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text
    assert "SortMergeJoin" not in text


def test_rows_of_a_large_table_are_not_gathered_in_one_task(spark):
    """A join by table alone would read all 40,000 rows in one task."""
    table = [F.lit("crm").alias("source_alias"), F.lit("public").alias("table_schema"), F.lit("orders").alias("table_name")]
    joined = text_rows.join_tables(spark.range(0, 40_000, 1, 8).select(*table, "id"), spark.range(1).select(*table, F.lit(40_000).alias("row_count")))
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 40_000 and max(per_task) == 5_000
