"""Replicate all tables of all sources in one pass.

A source with thousands of small tables costs thousands of Spark jobs if each
is synced on its own, and most of that time is start-up. Here the rows of all
tables go through the same few jobs, in the form of
:mod:`tidesync.operators.text_rows`: one read of the source, one join with the
replicas by table and key, and one write of every replica that changes.

A run (:func:`sync_tables`):

1. takes the largest cursor of each table as a cap, so that rows added during
   the read are left to the next run whole;
2. reads the source once into a fresh stage: every key, and the values of the
   rows to load;
3. judges each table by its staged rows. A table whose keys repeat or are NULL
   fails alone: its replica and watermark stay as they are;
4. counts replica keys that left the source, from key columns alone;
5. writes new replicas of the tables that change, a folder for each;
6. appends one run-log row per table. This publishes replicas and watermarks;
7. removes its stage.

Keys are joined by table and key, so a table that holds most of the rows is
spread over all tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.watermark import cursor_kind, cursor_number, number_text
from tidesync.operators import catalog as cat
from tidesync.operators import history as h
from tidesync.operators.catalog import TABLE_ID
from tidesync.operators.text_rows import ROW_VALUES, lowered, names_of, reshaped, value_of, values_of
from tidesync.session import ensure_utc, new_work_dir
from tidesync.sources.runlog import RunLog, utc_now
from tidesync.sources.sinks import ReplicaStore
from tidesync.sources.tables import Catalog, remove_own_folder

_NO_NAMES = "array<string>"
_OF_TABLE = "/target_table="


def plan_run(
    catalog: Catalog,
    runs: DataFrame,
    exclusions: Sequence[str] = (),
    candidates: Sequence[str] = cat.DEFAULT_CURSOR_CANDIDATES,
    fallback: bool = True,
) -> DataFrame:
    """The manifest with all that a run needs to know about each table.

    Adds ``source_names`` (lower-cased columns), ``cursor_kind`` (how cursors
    compare), ``last_value`` (the stored watermark, NULL unless the planned
    cursor produced it) and ``problem`` (why the table cannot be replicated).
    """
    found = cat.discover_tables(catalog.config, catalog.tables, exclusions)
    planned = cat.plan_modes(cat.table_profile(found, catalog.columns, catalog.constraints, catalog.key_columns, candidates), fallback)
    shared = cat.target_name_collisions(found).select("target_table", F.lit(True).alias("is_shared"))
    state = h.fold_state(runs).select(
        "source_alias", F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"), "last_value", "last_value_column"
    )
    names = F.transform("columns", lambda c: F.lower(c["column_name"]))
    cursor = F.get(F.filter("columns", lambda c: c["column_name"] == F.col("incremental_column")), F.lit(0))
    problem = (
        F.when(F.col("is_shared"), F.concat(F.lit("the target name is shared with another table: "), "target_table"))
        .when(F.size(F.array_distinct(names)) < F.size(names), "column names collide once lower-cased")
        .when(F.col("mode") == "error", "no cursor column and the full-refresh fallback is off")
    )
    return (
        planned.join(shared, "target_table", "left")
        .join(state, TABLE_ID, "left")
        .select(
            *TABLE_ID,
            "target_table",
            F.when(F.col("mode") == "incremental", "incremental").otherwise("full_refresh").alias("mode"),
            "incremental_column",
            "merge_key",
            names.alias("source_names"),
            cursor_kind(cursor["data_type"]).alias("cursor_kind"),
            F.when(F.col("last_value_column") == F.col("incremental_column"), F.col("last_value")).alias("last_value"),
            problem.alias("problem"),
        )
    )


def _staged_source(plan: DataFrame, source: DataFrame) -> DataFrame:
    """Key and cursor of every source row, and its values if the run loads it.

    Rows of tables with a problem are left out.
    """
    kind, last = F.col("cursor_kind"), F.col("last_value")
    wanted = plan.where("problem is null").select(*TABLE_ID, "mode", "incremental_column", "merge_key", "cursor_kind", "last_value")
    rows = source.join(wanted, TABLE_ID)
    text = value_of(F.col("row_values"), F.col("incremental_column"))
    rows = rows.withColumns({"cursor_text": text, "row_values": lowered(F.col("row_values"))})
    rows = rows.withColumn("cursor_number", cursor_number(F.col("cursor_text"), kind))

    capped = rows.groupBy(*TABLE_ID).agg(F.max("cursor_number").alias("most_number"), F.max("cursor_text").alias("most_text"))
    number, text = F.col("cursor_number"), F.col("cursor_text")
    above = last.isNull() | F.when(kind == "text", text > last).otherwise(number > cursor_number(last, kind))
    # Rows without a cursor are loaded with the first load only.
    later = F.when(kind == "text", text > F.col("most_text")).otherwise(number > F.col("most_number"))
    loads = (F.col("mode") == "full_refresh") | (F.coalesce(above, F.lit(False)) & ~F.coalesce(later, F.lit(False)))
    key = F.when(F.col("mode") == "incremental", values_of(F.col("row_values"), F.col("merge_key")))
    return rows.join(capped, TABLE_ID, "left").select(
        *TABLE_ID, "mode", key.alias("key"), loads.alias("loads"), "cursor_number", "cursor_text", F.when(loads, F.col("row_values")).alias("row_values")
    )


def _loads(staged: DataFrame) -> DataFrame:
    """Per table: rows loaded, the largest loaded cursor, and whether a loaded key repeats or is NULL."""
    per_key = staged.where("loads").groupBy(*TABLE_ID, "mode", "key").agg(
        F.count("*").alias("rows"), F.max("cursor_number").alias("newest_number"), F.max("cursor_text").alias("newest_text")
    )
    unsafe = (F.col("mode") == "incremental") & ((F.col("rows") > 1) | F.exists("key", lambda k: k.isNull()))
    return per_key.groupBy(*TABLE_ID).agg(
        F.sum("rows").alias("rows_loaded"), F.max("newest_number").alias("newest_number"), F.max("newest_text").alias("newest_text"), F.max(unsafe).alias("unsafe_key")
    )


def _vanished(plan: DataFrame, staged: DataFrame, replica: DataFrame) -> DataFrame:
    """Per incremental table: how many replica rows have a key that is gone from the source."""
    keyed = replica.join(plan.where("problem is null and mode = 'incremental'").select(*TABLE_ID, "merge_key"), TABLE_ID)
    keys = keyed.select(*TABLE_ID, values_of(F.col("row_values"), F.col("merge_key")).alias("key"))
    there = staged.where("mode = 'incremental'").select(*TABLE_ID, "key")
    return _without_null(keys).join(_without_null(there), [*TABLE_ID, "key"], "left_anti").union(keys.where(~_is_whole("key"))).groupBy(*TABLE_ID).agg(F.count("*").alias("rows_deleted"))


def _is_whole(key: str):
    return F.forall(key, lambda k: k.isNotNull())


def _without_null(keys: DataFrame) -> DataFrame:
    """Keys that can match: arrays with a NULL part would equal each other."""
    return keys.where(_is_whole("key"))


def _new_replicas(outcome: DataFrame, staged: DataFrame, replica: DataFrame, synced_at: dt.datetime) -> DataFrame:
    """All rows of the new replicas of the tables in ``outcome``.

    Every row gets the columns of its replica, then those new at the source.
    """
    values, by_key = F.col("row_values"), [*TABLE_ID, "key"]
    tables = outcome.select(*TABLE_ID, "target_table", "mode", "merge_key", "source_names", "all_names")
    loaded_at = F.lit(synced_at).cast("timestamp")
    full = staged.where("mode = 'full_refresh'").join(tables.drop("mode"), TABLE_ID).select(
        *TABLE_ID, "target_table", loaded_at.alias("synced_at"), reshaped(values, F.col("all_names")).alias("row_values")
    )
    # Only loaded keys are known to be unique, so equal keys are joined to one first.
    there = _without_null(staged.where("mode = 'incremental'")).groupBy(*by_key).agg(F.any_value("row_values", True).alias("new_values"))
    there = there.join(tables.select(*TABLE_ID), TABLE_ID, "left_semi")
    old = replica.join(tables.where("mode = 'incremental'").select(*TABLE_ID, "merge_key"), TABLE_ID)
    old = _without_null(old.select(*TABLE_ID, values_of(values, F.col("merge_key")).alias("key"), F.col("synced_at").alias("old_synced_at"), values.alias("old_values")))
    merged = there.join(old, by_key, "left").where("new_values is not null or old_values is not null").join(tables, TABLE_ID)
    new = F.col("new_values").isNotNull()
    merged_value = lambda n: F.when(new & F.array_contains("source_names", n), value_of(F.col("new_values"), n)).otherwise(value_of(F.col("old_values"), n))
    row = F.transform("all_names", lambda n: F.struct(n.alias("column_name"), merged_value(n).alias("value")))
    return full.union(merged.select(*TABLE_ID, "target_table", F.when(new, loaded_at).otherwise(F.col("old_synced_at")), row))


def read_replica_rows(spark: SparkSession, location: str) -> DataFrame:
    """The rows of one replica that :func:`sync_tables` wrote; none if it was left empty."""
    version, target_table = location.rsplit(_OF_TABLE, 1)
    schema = f"source_alias string, table_schema string, table_name string, synced_at timestamp, row_values {ROW_VALUES}, target_table string"
    return spark.read.schema(schema).parquet(version).where(F.col("target_table") == target_table)


def sync_tables(
    spark: SparkSession,
    plan: DataFrame,
    source: DataFrame,
    replica: DataFrame,
    runlog: RunLog,
    store: ReplicaStore,
    run_id: str,
    synced_at: dt.datetime | None = None,
) -> DataFrame:
    """Bring the replicas of all tables of ``plan`` up to date and return their run-log rows.

    ``source`` and ``replica`` hold rows of all tables; replica rows have
    lower-cased column names and ``synced_at``. Incremental tables load the rows
    above their watermark and lose the rows whose key left the source; others
    are replaced. New source columns are added to a replica, and columns that the
    source dropped stay. A table that does not change keeps its version, and the
    location in its log row is NULL.
    """
    ensure_utc(spark)
    started, stage = utc_now(), new_work_dir(spark, "stage")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{stage}/{name}")
        return spark.read.schema(df.schema).parquet(f"{stage}/{name}")

    try:
        plan = staged(plan, "plan")
        rows = staged(_staged_source(plan, source), "source")
        held = replica.groupBy(*TABLE_ID).agg(F.array_distinct(F.flatten(F.collect_set(names_of(F.col("row_values"))))).alias("replica_names"))
        of_replica = F.coalesce("replica_names", F.array().cast(_NO_NAMES))
        added = F.array_except("source_names", of_replica)
        problem = F.coalesce("problem", F.when(F.col("unsafe_key"), "a key repeats or is NULL among the loaded rows"))
        outcome = plan.join(_loads(rows), TABLE_ID, "left").join(_vanished(plan, rows, replica), TABLE_ID, "left").join(held, TABLE_ID, "left")
        outcome = outcome.withColumns({"problem": problem, "all_names": F.concat(of_replica, added), "is_new": F.col("replica_names").isNull(), "adds": F.size(added) > 0})
        changes = F.col("problem").isNull() & ((F.col("mode") == "full_refresh") | F.col("is_new") | F.col("adds") | (F.coalesce("rows_loaded", F.lit(0)) + F.coalesce("rows_deleted", F.lit(0)) > 0))
        outcome = staged(outcome.withColumn("changes", changes), "outcome")

        version = store.new_location("tables")
        written = _new_replicas(outcome.where("changes"), rows, replica, synced_at or started)
        written.hint("rebalance", "target_table").write.partitionBy("target_table").parquet(version)
        ok, kind = F.col("problem").isNull(), F.col("cursor_kind")
        newest = F.when(kind == "text", F.col("newest_text")).otherwise(number_text(F.col("newest_number"), kind))
        last_value = F.when(ok & (F.col("mode") == "incremental"), F.coalesce(newest, "last_value"))
        location = F.when(F.col("changes"), F.concat(F.lit(f"{version}{_OF_TABLE}"), "target_table"))
        log = outcome.select(
            F.lit(run_id).alias("run_id"),
            "source_alias",
            F.col("table_schema").alias("source_schema"),
            F.col("table_name").alias("source_table"),
            "target_table",
            "mode",
            "incremental_column",
            last_value.alias("last_value"),
            F.when(last_value.isNotNull(), F.col("incremental_column")).alias("last_value_column"),
            F.lit(started).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
            F.when(ok, "ok").otherwise("error").alias("status"),
            F.when(ok, F.coalesce("rows_loaded", F.lit(0))).otherwise(0).alias("rows_loaded"),
            F.when(ok, F.coalesce("rows_deleted", F.lit(0))).otherwise(0).alias("rows_deleted"),
            F.col("problem").alias("error_message"),
            location.alias("location"),
        )
        return runlog.append_frame(log)
    finally:
        remove_own_folder(spark, stage)
