"""State and reports derived from the append-only run log.

The run log has one row per table attempt (schema in
:data:`tidesync.sources.runlog.RUN_LOG_SCHEMA`). A row appended twice (same
``seq``) counts once: :func:`distinct_runs` removes such copies first. A table
is identified by ``(source_alias, source_schema, source_table)``.

Per-table "latest" values use ``max_by`` aggregates, which combine partially
on the map side, so a table holding a large share of the log never lands in
one task. Order-dependent reports (streaks, running totals, previous values)
go through :mod:`tidesync.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.values import error_signature, seconds_between
from tidesync.functions.watermark import watermark_less
from tidesync.operators.sequence import next_order, prefix_sums, previous_row, top_k_per_group

TABLE = ["source_alias", "source_schema", "source_table"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``seq`` (rows sharing a ``seq`` are copies)."""
    return runs.dropDuplicates(["seq"])


def _latest(value: Column, when: Column | None = None) -> Column:
    """Value of the highest-seq row (among rows where ``when`` holds)."""
    order = F.col("seq") if when is None else F.when(when, F.col("seq"))
    return F.max_by(value, order)


def fold_state(runs: DataFrame) -> DataFrame:
    """Current state per table.

    From the highest-seq run: target, mode, cursor, time, status, error and
    rows. The watermark (and the column that produced it) comes from the
    highest-seq run that stored one, the replica location from the
    highest-seq run that wrote one, so a failed run never erases either.
    """
    last = F.struct(
        "target_table", "mode", "incremental_column", "finished_at", "status", "error_message", "rows_loaded"
    )
    has_value = F.col("last_value").isNotNull()
    return (
        distinct_runs(runs)
        .groupBy(*TABLE)
        .agg(
            _latest(last).alias("l"),
            _latest(F.struct("last_value", "last_value_column"), has_value).alias("w"),
            _latest(F.col("location"), F.col("location").isNotNull()).alias("location"),
            F.sum("rows_loaded").alias("rows_loaded_total"),
        )
        .select(
            *TABLE,
            F.col("l.target_table").alias("target_table"),
            F.col("l.mode").alias("mode"),
            F.col("l.incremental_column").alias("incremental_column"),
            F.col("w.last_value").alias("last_value"),
            F.col("w.last_value_column").alias("last_value_column"),
            F.col("l.finished_at").alias("last_run_at"),
            F.col("l.status").alias("last_status"),
            F.col("l.error_message").alias("last_error"),
            F.col("l.rows_loaded").alias("rows_loaded_last"),
            F.col("rows_loaded_total").cast("bigint").alias("rows_loaded_total"),
            F.col("location"),
        )
    )


def state_report(state: DataFrame) -> DataFrame:
    """The ten-column state report, ordered by alias, schema and table."""
    return state.select(
        *TABLE,
        "target_table",
        "mode",
        "last_value",
        "last_run_at",
        "last_status",
        "rows_loaded_last",
        "rows_loaded_total",
    ).orderBy(*TABLE)


def lookup_state(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Attach each planned table's stored state, NULL for a table never synced."""
    s = state.select(
        F.col("source_alias"),
        F.col("source_schema").alias("table_schema"),
        F.col("source_table").alias("table_name"),
        F.col("mode").alias("state_mode"),
        F.col("incremental_column").alias("state_incremental_column"),
        "last_value",
        "last_value_column",
        "last_status",
    )
    keys = ["source_alias", "table_schema", "table_name"]
    return manifest.select(*keys).join(s, keys, "left")


def plan_drift(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Planned tables whose mode or cursor differs from their stored state.

    ``manifest`` is the sync manifest, ``state`` the folded run-log state.
    ``forces_reread`` marks incremental plans whose stored watermark was not
    produced by the planned cursor, so the next run reads every row. Tables
    never synced are not listed.
    """
    s = state.select(
        F.col("source_alias"),
        F.col("source_schema").alias("table_schema"),
        F.col("source_table").alias("table_name"),
        F.col("mode").alias("state_mode"),
        F.col("incremental_column").alias("state_cursor"),
        F.col("last_value_column"),
    )
    keys = ["source_alias", "table_schema", "table_name"]
    j = manifest.join(s, keys, "inner")
    drift = ~F.col("mode").eqNullSafe(F.col("state_mode")) | ~F.col("incremental_column").eqNullSafe(F.col("state_cursor"))
    reread = (F.col("mode") == "incremental") & ~F.col("incremental_column").eqNullSafe(F.col("last_value_column"))
    return j.where(drift).select(
        *keys,
        F.col("mode").alias("planned_mode"),
        "state_mode",
        F.col("incremental_column").alias("planned_cursor"),
        "state_cursor",
        reread.alias("forces_reread"),
    )


def recent_runs(runs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest runs, by start time then ``seq``, newest first.

    Planned as a per-partition top-``n`` followed by one small merge.
    """
    return (
        distinct_runs(runs)
        .orderBy(F.col("started_at").desc(), F.col("seq").desc())
        .limit(n)
        .select(
            "seq",
            "run_id",
            *TABLE,
            "target_table",
            "mode",
            "status",
            "rows_loaded",
            "started_at",
            "finished_at",
        )
    )


def state_as_of(runs: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each table's state from the runs started strictly before ``cutoff``."""
    state = fold_state(runs.where(F.col("started_at") < F.lit(cutoff)))
    return state.select(
        *TABLE, "last_status", "last_run_at", "last_value", "last_value_column", "rows_loaded_total"
    )


def watermark_state(runs: DataFrame, alias: str, schema: str, table: str, column: str | None = None) -> tuple[str | None, str | None]:
    """The stored watermark of one table: (last_value, last_value_column).

    From the highest-seq run with a non-NULL watermark; with ``column``,
    only runs whose watermark came from that column count. One row reaches
    the driver.
    """
    rows = runs.where(
        (F.col("source_alias") == alias)
        & (F.col("source_schema") == schema)
        & (F.col("source_table") == table)
        & F.col("last_value").isNotNull()
    )
    if column is not None:
        rows = rows.where(F.col("last_value_column") == column)
    row = rows.agg(F.max_by(F.struct("last_value", "last_value_column"), F.col("seq")).alias("w")).first()
    if row is None or row["w"] is None:
        return None, None
    return row["w"]["last_value"], row["w"]["last_value_column"]


def retry_failed(runs: DataFrame) -> DataFrame:
    """Tables whose latest run failed, with what a retry needs.

    ``failed_runs`` counts error runs after the table's last ok run (all of
    its runs if it never succeeded). The per-table summary joined back is one
    row per table; adaptive execution broadcasts it when it is small and
    splits a hot table's partition otherwise.
    """
    d = distinct_runs(runs)
    last = F.struct("status", "target_table", "mode", "incremental_column", "started_at", "error_message")
    summary = d.groupBy(*TABLE).agg(
        _latest(last).alias("l"),
        _latest(F.struct("last_value", "last_value_column"), F.col("last_value").isNotNull()).alias("w"),
        F.max(F.when(F.col("status") == "ok", F.col("seq"))).alias("last_ok_seq"),
    ).where(F.col("l.status") == "error")
    trailing = (
        d.where(F.col("status") == "error")
        .join(summary.select(*TABLE, "last_ok_seq"), TABLE, "inner")
        .where(F.col("last_ok_seq").isNull() | (F.col("seq") > F.col("last_ok_seq")))
        .groupBy(*TABLE)
        .agg(F.count("*").alias("failed_runs"))
    )
    return summary.join(trailing, TABLE, "left").select(
        *TABLE,
        F.col("l.target_table").alias("target_table"),
        F.col("l.mode").alias("mode"),
        F.col("l.incremental_column").alias("incremental_column"),
        F.col("w.last_value").alias("resume_value"),
        F.col("w.last_value_column").alias("resume_column"),
        F.col("l.started_at").alias("failed_at"),
        F.col("l.error_message").alias("last_error"),
        F.coalesce(F.col("failed_runs"), F.lit(0)).cast("bigint").alias("failed_runs"),
    )


def _streaks(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Maximal streaks of error runs per table, and the numbered runs.

    A run's island number ``breaks`` is the count of non-error runs up to it,
    so consecutive error runs share one. One row per streak: length, first
    and last run.
    """
    d = distinct_runs(runs).select(*TABLE, "seq", "status", "started_at", "finished_at")
    not_error = F.when(F.col("status") == "error", 0).otherwise(1).cast("long")
    numbered = prefix_sums(d, TABLE, "seq", {"breaks": not_error})
    return (
        numbered.where(F.col("status") == "error")
        .groupBy(*TABLE, "breaks")
        .agg(
            F.count("*").alias("streak_runs"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("started_at", F.col("seq")).alias("streak_start"),
            F.max_by("started_at", F.col("seq")).alias("streak_end"),
        )
    ), numbered


def longest_failure_streaks(runs: DataFrame) -> DataFrame:
    """Each failing table's longest unbroken run of failures (earliest on ties)."""
    streaks, numbered = _streaks(runs)
    last_seq = numbered.groupBy(*TABLE).agg(F.max("seq").alias("table_last_seq"))
    best = streaks.groupBy(*TABLE).agg(
        F.max_by(
            F.struct("streak_runs", "streak_start", "streak_end", "last_seq"),
            F.struct(F.col("streak_runs"), -F.col("first_seq")),
        ).alias("b")
    )
    return best.join(last_seq, TABLE, "inner").select(
        *TABLE,
        F.col("b.streak_runs").cast("bigint").alias("streak_runs"),
        F.col("b.streak_start").alias("streak_start"),
        F.col("b.streak_end").alias("streak_end"),
        (F.col("b.last_seq") == F.col("table_last_seq")).alias("open"),
    )


def recovery_times(runs: DataFrame) -> DataFrame:
    """Each closed failure streak: when it began, how long, and when it recovered.

    The run right after streak ``k`` (island ``k``) is the table's
    ``k + 1``-th non-error run; it is found by an equi-join on that number
    and counts as a recovery when it is ok.
    """
    streaks, numbered = _streaks(runs)
    oks = numbered.where(F.col("status") == "ok").select(
        *TABLE, F.col("breaks").alias("closing"), F.col("finished_at").alias("recovered_at")
    )
    return (
        streaks.withColumn("closing", F.col("breaks") + 1)
        .join(oks, [*TABLE, "closing"], "inner")
        .select(
            *TABLE,
            "first_seq",
            F.col("streak_start").alias("failed_at"),
            F.col("streak_runs").cast("bigint").alias("failed_runs"),
            "recovered_at",
            seconds_between(F.col("streak_start"), F.col("recovered_at")).alias("downtime_seconds"),
        )
    )


def cursor_changes(runs: DataFrame) -> DataFrame:
    """Runs whose cursor column differs (NULL-safe) from the table's previous run."""
    d = distinct_runs(runs).select(*TABLE, "seq", "incremental_column")
    prev = previous_row(d, TABLE, "seq", ["incremental_column"])
    return prev.where(
        F.col("prev_exists") & ~F.col("incremental_column").eqNullSafe(F.col("prev_incremental_column"))
    ).select(
        *TABLE,
        "seq",
        F.col("prev_incremental_column").alias("from_column"),
        F.col("incremental_column").alias("to_column"),
    )


def watermark_regressions(runs: DataFrame) -> DataFrame:
    """Runs whose watermark is below the previous one from the same column.

    Texts compare in their own type: all-digit texts as integers, others as
    UTC timestamps, so ``'10'`` after ``'9'`` is no regression.
    """
    d = distinct_runs(runs).where(F.col("last_value").isNotNull()).select(
        *TABLE, "seq", "last_value", "last_value_column"
    )
    prev = previous_row(d, [*TABLE, "last_value_column"], "seq", ["last_value"])
    return prev.where(
        F.col("prev_exists") & F.coalesce(watermark_less(F.col("last_value"), F.col("prev_last_value")), F.lit(False))
    ).select(*TABLE, "seq", F.col("prev_last_value").alias("previous_value"), "last_value")


def rows_loaded_running_total(runs: DataFrame) -> DataFrame:
    """Every run with the rows its table has loaded up to and including it."""
    d = distinct_runs(runs).select(*TABLE, "seq", "rows_loaded")
    return prefix_sums(d, TABLE, "seq", {"running_total": F.col("rows_loaded").cast("long")}).select(
        *TABLE, "seq", "rows_loaded", F.col("running_total").cast("bigint").alias("running_total")
    )


def load_anomalies(runs: DataFrame, window: int = 24, sigmas: float = 4.0, margin: float = 10.0) -> DataFrame:
    """Incremental ok runs that loaded far more rows than the table's recent runs.

    The baseline is the ``window`` previous ok incremental runs of the table:
    their mean and population standard deviation. Sums are exact: running
    sums of rows and of squared rows (decimal) at a run and ``window`` runs
    earlier give the window's totals through one equi-join on position.
    """
    wide = T.DecimalType(38, 0)
    d = distinct_runs(runs).where((F.col("status") == "ok") & (F.col("mode") == "incremental")).select(
        *TABLE, "seq", "rows_loaded"
    )
    sums = prefix_sums(
        d,
        TABLE,
        "seq",
        {"s1": F.col("rows_loaded").cast(wide), "s2": (F.col("rows_loaded").cast(wide) * F.col("rows_loaded").cast(wide)).cast(wide)},
    )
    earlier = sums.select(
        *TABLE,
        (F.col("rn") + window).alias("rn"),
        F.col("s1_before").alias("e1"),
        F.col("s2_before").alias("e2"),
    )
    joined = sums.where(F.col("rn") > window).join(earlier, [*TABLE, "rn"], "inner")
    s1 = (F.col("s1_before") - F.col("e1")).cast(wide)
    s2 = (F.col("s2_before") - F.col("e2")).cast(wide)
    mean = s1.cast("double") / window
    var = ((s2 * window - s1 * s1).cast("double")) / float(window * window)
    out = joined.select(
        *TABLE,
        "seq",
        "rows_loaded",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"),
    )
    return out.where(
        (F.col("rows_loaded") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
        & (F.col("rows_loaded") > F.col("baseline_mean") + margin)
    )


def table_run_stats(runs: DataFrame) -> DataFrame:
    """Per table: run and outcome counts, rows loaded, durations, first and last start."""
    d = distinct_runs(runs).withColumn("duration", seconds_between(F.col("started_at"), F.col("finished_at")))
    return d.groupBy(*TABLE).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "ok").alias("ok_runs"),
        F.count_if(F.col("status") == "error").alias("error_runs"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.avg("duration").alias("mean_duration_seconds"),
        F.max("duration").alias("max_duration_seconds"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
    )


def daily_load_volume(runs: DataFrame) -> DataFrame:
    """Per source and UTC day: runs by outcome, rows loaded and deleted by ok runs."""
    d = distinct_runs(runs).withColumn("day", F.to_date("started_at"))
    ok = F.col("status") == "ok"
    return d.groupBy("source_alias", "day").agg(
        F.count("*").alias("runs"),
        F.count_if(ok).alias("ok_runs"),
        F.count_if(F.col("status") == "error").alias("error_runs"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_loaded"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_deleted"))), F.lit(0)).cast("bigint").alias("rows_deleted"),
    )


def slowest_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """Per source, the ``k`` longest runs (ties to the smaller seq), ranked from 1."""
    d = distinct_runs(runs).withColumn("duration_seconds", seconds_between(F.col("started_at"), F.col("finished_at")))
    top = top_k_per_group(
        d, ["source_alias"], [F.col("duration_seconds").desc(), F.col("seq").asc()], k, F.col("seq")
    )
    return top.select(*TABLE, "seq", "duration_seconds", F.col("rank").cast("int").alias("rank"))


def error_digest(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by error signature: how often, where and when."""
    d = distinct_runs(runs).where(F.col("status") == "error").withColumn("signature", error_signature(F.col("error_message")))
    return d.groupBy("signature").agg(
        F.count("*").alias("runs"),
        F.count_distinct(*[F.col(c) for c in TABLE]).alias("tables"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def table_freshness(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Per table: last successful finish, seconds since then, and latest status."""
    d = distinct_runs(runs)
    agg = d.groupBy(*TABLE).agg(
        F.max(F.when(F.col("status") == "ok", F.col("finished_at"))).alias("last_ok_at"),
        _latest(F.col("status")).alias("last_status"),
    )
    return agg.select(
        *TABLE,
        "last_ok_at",
        seconds_between(F.col("last_ok_at"), F.lit(now).cast("timestamp")).alias("staleness_seconds"),
        "last_status",
    )


def run_summary(runs: DataFrame, sources: DataFrame, run_id: str) -> DataFrame:
    """One run's outcome per active source; sources with no rows get zeros.

    ``sources`` is the source configuration (alias as configured, ``active``).
    """
    d = distinct_runs(runs.where(F.col("run_id") == run_id))
    ok = F.col("status") == "ok"
    agg = d.groupBy("source_alias").agg(
        F.count_distinct("source_schema", "source_table").alias("tables"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.sum(F.when(ok, F.col("rows_loaded"))).alias("rows"),
    )
    active = sources.where(F.col("active")).select(F.lower("source_alias").alias("source_alias")).dropDuplicates()
    cols = ["tables", "ok", "error", "rows"]
    out = active.join(agg, "source_alias", "left").select(
        "source_alias", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    return out.withColumn("success", F.col("error") == 0)


def replica_version_as_of(runs: DataFrame, at: dt.datetime) -> DataFrame:
    """Per table, the replica version current at ``at`` (for rollback or audit)."""
    d = distinct_runs(runs).where(
        (F.col("status") == "ok") & F.col("location").isNotNull() & (F.col("finished_at") <= F.lit(at))
    )
    return d.groupBy(*TABLE).agg(
        _latest(F.struct("location", "seq", "finished_at", "last_value")).alias("v")
    ).select(*TABLE, "v.location", "v.seq", "v.finished_at", "v.last_value")


def obsolete_versions(runs: DataFrame, now: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """Replica versions that are not current and older than the retention period.

    A table's current version is the location of its highest-seq run that has
    one. Listing only; removing the folders is a separate step.
    """
    d = distinct_runs(runs).where(F.col("location").isNotNull())
    current = d.groupBy(*TABLE).agg(_latest(F.col("location")).alias("location"))
    written = d.groupBy(*TABLE, "location").agg(
        F.min_by(F.struct("seq", "finished_at"), F.col("seq")).alias("w")
    )
    cutoff = F.lit(now - retention)
    return (
        written.join(current.select("location"), "location", "left_anti")
        .where(F.col("w.finished_at") < cutoff)
        .select(*TABLE, "location", F.col("w.seq").alias("seq"), F.col("w.finished_at").alias("finished_at"))
        .dropDuplicates(["location"])
    )


def missed_schedule_slots(runs: DataFrame, first_slot: dt.datetime, last_slot: dt.datetime) -> DataFrame:
    """Hourly slots in which a scheduled source ran no table.

    A source is scheduled when any of its run ids starts with ``scheduled__``.
    Each scheduled source is expanded into the slot range, then the slots
    whose scheduled run id occurs are removed with an anti-join.
    """
    scheduled = runs.where(F.col("run_id").startswith("scheduled__"))
    sources = scheduled.select("source_alias").distinct()
    slots = F.explode(F.sequence(F.lit(first_slot), F.lit(last_slot), F.expr("INTERVAL 1 HOUR")))
    expected = sources.select("source_alias", slots.alias("slot_start")).withColumn(
        "run_id",
        F.concat(F.lit("scheduled__"), F.date_format("slot_start", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")),
    )
    seen = scheduled.select("source_alias", "run_id").distinct()
    return expected.join(seen, ["source_alias", "run_id"], "left_anti").select("source_alias", "slot_start")


def overlapping_runs(runs: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Pairs of runs of one table whose time intervals overlap.

    A range self-join made an equi-join: each run is listed under every
    time bucket its interval touches, runs meet only within a (table, bucket),
    and a pair is kept in the bucket of the later start, so it appears once.
    Work grows with the runs per table per bucket, not with the table's size.
    """
    width = bucket_minutes * 60 * 1_000_000
    d = distinct_runs(runs).select(*TABLE, "seq", "started_at", "finished_at")
    lo = F.least(F.unix_micros("started_at"), F.unix_micros("finished_at"))
    hi = F.greatest(F.unix_micros("started_at"), F.unix_micros("finished_at"))
    spread = d.withColumn("bucket", F.explode(F.sequence(F.floor(lo / width), F.floor(hi / width))))
    a = spread.select(*TABLE, "bucket", *[F.col(c).alias(f"a_{c}") for c in ("seq", "started_at", "finished_at")])
    b = spread.select(*TABLE, "bucket", *[F.col(c).alias(f"b_{c}") for c in ("seq", "started_at", "finished_at")])
    pairs = a.join(b, [*TABLE, "bucket"], "inner").where(
        (F.col("a_seq") < F.col("b_seq"))
        & (F.col("a_started_at") < F.col("b_finished_at"))
        & (F.col("b_started_at") < F.col("a_finished_at"))
    )
    home = F.floor(F.unix_micros(F.greatest("a_started_at", "b_started_at")) / width)
    return (
        pairs.where(F.col("bucket") == home)
        .select(*TABLE, F.col("a_seq").alias("seq_a"), F.col("b_seq").alias("seq_b"))
        .dropDuplicates(["seq_a", "seq_b"])
    )


def approx_tables_per_day(runs: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Per source and UTC day, an estimate of the distinct tables attempted.

    One HLL sketch per (source, day). It keeps small sets as lists of their
    hashes, so the usual counts per day are exact.
    """
    d = distinct_runs(runs).withColumn("day", F.to_date("started_at"))
    return d.groupBy("source_alias", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat_ws("\0", "source_schema", "source_table"), F.lit(lg_registers))).cast("double").alias("tables")
    )


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source, approximate median, 95th and 99th percentile run durations."""
    d = distinct_runs(runs).withColumn("duration", seconds_between(F.col("started_at"), F.col("finished_at")))
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("source_alias").agg(q.alias("q")).select(
        "source_alias", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def plan_parallel_sync(manifest: DataFrame, runs: DataFrame, workers: int = 4) -> DataFrame:
    """Divide each source's tables among ``workers`` by the median time of their runs.

    Tables are laid end to end, in a fixed order, and the line is cut into equal
    lengths; a table goes to the worker in whose part it starts. So no worker
    exceeds its share by more than one table. Tables without a successful run
    count as zero seconds.
    """
    ids = ["source_alias", "table_schema", "table_name"]
    ok = distinct_runs(runs).where(F.col("status") == "ok")
    seconds = ok.select("source_alias", F.col("source_schema").alias("table_schema"), F.col("source_table").alias("table_name"), seconds_between(F.col("started_at"), F.col("finished_at")).alias("s"))
    expected = seconds.groupBy(*ids).agg(F.median("s").alias("expected_seconds"))
    tables = manifest.select(*ids).join(expected, ids, "left").withColumn("expected_seconds", F.coalesce("expected_seconds", F.lit(0.0)))
    line = Window.partitionBy("source_alias").orderBy("table_schema", "table_name")
    starts = F.sum("expected_seconds").over(line) - F.col("expected_seconds")
    share = F.sum("expected_seconds").over(Window.partitionBy("source_alias")) / workers
    worker = F.when(share > 0, F.least(F.floor(starts / share) + 1, F.lit(workers))).otherwise(1)
    return tables.select(*ids, "expected_seconds", worker.cast("int").alias("worker"))


def waits_for_success(runs: DataFrame) -> DataFrame:
    """Every time span in which a table waited for its next successful run.

    A wait begins (``waits_from``) when a table is first started and whenever it
    succeeds, and ends with its next success (``resolved_at``, NULL if there is
    none yet). ``failed_runs`` counts the failures that ended in between.

    Successes are numbered along each table's time, so every run finds its wait
    by its number, and a table with very many runs is spread over many tasks.
    """
    once = distinct_runs(runs)
    ended = once.select(*TABLE, F.col("finished_at").alias("t"), (F.col("status") == "ok").cast("long").alias("begins"), (F.col("status") == "error").cast("long").alias("failed"))
    started = once.groupBy(*TABLE).agg(F.min("started_at").alias("t")).select(*TABLE, "t", F.lit(1).cast("long").alias("begins"), F.lit(0).cast("long").alias("failed"))
    events = ended.union(started).groupBy(*TABLE, F.unix_micros("t").alias("t")).agg(F.max("begins").alias("begins"), F.sum("failed").alias("failed"))
    numbered = prefix_sums(events, TABLE, "t", {"wait": F.col("begins")}, buckets=64)
    waits = numbered.where("wait > 0").groupBy(*TABLE, "wait").agg(F.min("t").alias("t"), F.sum("failed").alias("failed_runs"))
    followed = next_order(waits, TABLE, "t", buckets=64, name="next")
    return followed.select(*TABLE, F.timestamp_micros("t").alias("waits_from"), F.timestamp_micros("next").alias("resolved_at"), "failed_runs")
