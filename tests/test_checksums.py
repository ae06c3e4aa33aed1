"""Comparison by checksums, and the repair of a replica, against full comparisons."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidesync.operators.checksums import differing_ranges, vanished_keys
from tidesync.plans import invoice_reports
from tidesync.plans import repair
from tidesync.sources.runlog import RunLog
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import read_table


def numbers(spark, n: int):
    return spark.range(n).select(F.col("id"), (F.col("id") % 7).alias("part"), F.when(F.col("id") % 5 > 0, F.col("id") * 2).alias("value"))


def test_equal_tables_have_no_differing_rows(spark):
    left = numbers(spark, 5000)
    assert [df.count() for df in differing_ranges(left, left.orderBy(F.desc("id")), ["id"], ["value"])] == [0, 0]
    assert vanished_keys(left, left, ["id", "part"]).count() == 0


def test_few_changes_leave_few_rows(spark):
    left = numbers(spark, 20_000)
    changed = F.when(F.col("id") == 5, 1).when(F.col("id") != 6, F.col("value"))  # a NULL gets a value, a value becomes NULL
    cut = differing_ranges(left, left.withColumn("value", changed), ["id"], ["value"])
    assert all({5, 6} <= {r["id"] for r in df.collect()} and df.count() < 50 for df in cut)


def test_a_repaired_replica_differs_only_where_values_do_not_fit(spark, sf0001, scratch):
    source, compared = read_table(spark, sf0001, "invoices"), invoice_reports.COMPARED
    log, store = RunLog(spark, f"{scratch}/log"), ReplicaStore(f"{scratch}/replicas")

    def run(current, name):
        return repair.repair_replica(spark, source, invoice_reports.INVOICES, ["id"], compared, current, log, store, name, f"{scratch}/{name}")

    first = run(read_table(spark, sf0001, "invoices_replica"), "first")
    again = run(spark.read.parquet(first.location), "again")
    assert first.status == again.status == "ok" and first.log_row["rows_loaded"] > 0
    assert again.location is None and again.log_row["last_value"] is None
    aside = {r["id"] for r in spark.read.parquet(f"{scratch}/again").collect()}
    assert aside == {r["id"] for r in source.where("abs(total) >= 1e10").collect()}
