"""Jobs over the stored tables whose results are stated here rather than in SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import duck
from tidesync.plans import catalog_reports, invoice_reports, table_reports


def test_schema_diff_lists_added_dropped_and_retyped(spark, sf001):
    got = {tuple(r) for r in invoice_reports.schema_diff(spark, sf001).collect()}
    assert got == {
        ("total", "retyped", "decimal(14,2)", "decimal(12,2)"),
        ("tags", "retyped", "array<string>", "string"),
        ("currency", "added", "string", None),
        ("legacy_code", "dropped", None, "string"),
    }


def test_sync_sources_logs_every_discovered_table_once(spark, sf001):
    runs = table_reports.run_of_all_tables(spark, sf001)
    discovered = catalog_reports.discover_tables(spark, sf001).count()
    assert runs.count() == discovered
    assert runs.select("run_id").distinct().count() == 1
    assert runs.select("seq").distinct().count() == discovered
    status = {(r["source_table"], r["status"]) for r in runs.where(
        (F.col("source_alias") == "billing") & (F.col("source_schema") == "public")
        & F.col("source_table").isin("invoices", "app_settings")).collect()}
    assert status == {("invoices", "ok"), ("app_settings", "ok")}
    failed = runs.where(F.col("status") == "error")
    assert failed.where((F.col("rows_loaded") != 0) | F.col("last_value").isNotNull() | F.col("error_message").isNull()).count() == 0
    invoices = runs.where(F.col("source_table") == "invoices").collect()[0]
    con = duck(sf001)
    deleted = con.execute("SELECT count(*) FROM invoices_replica WHERE id NOT IN (SELECT id FROM invoices)").fetchone()[0]
    assert invoices["rows_deleted"] == deleted
    assert spark.read.parquet(invoices["location"]).count() == invoice_reports.sync_incremental(spark, sf001).count()


def test_typed_full_refresh_fails_cleanly_on_values_that_do_not_fit(spark, sf001, scratch):
    from tidesync.operators import history as h
    from tidesync.plans import sync as jobs
    from tidesync.sources.runlog import RunLog
    from tidesync.sources.sinks import ReplicaStore
    from tidesync.sources.tables import read_table, table_path

    log = RunLog(spark, f"{scratch}/log", history=[table_path(sf001, "sync_runs")])
    before = h.watermark_state(log.read(), "billing", "public", "invoices", column="updated_at")
    res = jobs.sync_full_refresh(spark, read_table(spark, sf001, "invoices"), invoice_reports.INVOICES,
                                 read_table(spark, sf001, "invoices_replica"), log, ReplicaStore(f"{scratch}/r"),
                                 "manual_test", key=["id"])
    assert res.status == "error" and res.location is None
    row = res.log_row
    assert row["rows_loaded"] == 0 and row["last_value"] is None and row["location"] is None
    assert "does not fit" in row["error_message"]
    assert h.watermark_state(log.read(), "billing", "public", "invoices", column="updated_at") == before
