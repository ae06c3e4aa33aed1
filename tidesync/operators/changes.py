"""Operators over a landed change feed.

A change feed holds full row images of a source table plus ``landed_at``
(landing time) and ``batch_id`` (landing batch, rising with ``landed_at``).
It carries no delete marker. A change row is *valid* when its key and its
cursor are both present; only valid rows may change a replica.

Per-key reductions use aggregates (``max_by``, ``count``) that combine
partially on the map side, so a key holding a large share of the feed is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.functions.values import seconds_between
from tidesync.operators.sequence import next_order, prefix_max_before

LANDING_COLUMNS = ("landed_at", "batch_id")


def is_valid(key: str = "id", cursor: str = "updated_at") -> Column:
    """True for change rows that carry both a key and a cursor."""
    return F.col(key).isNotNull() & F.col(cursor).isNotNull()


def image_columns(changes: DataFrame) -> list[str]:
    """The source columns of a change feed (everything but the landing columns)."""
    return [c for c in changes.columns if c not in LANDING_COLUMNS]


def newest_per_key(changes: DataFrame, key: str | Sequence[str] = "id", cursor: str = "updated_at") -> DataFrame:
    """The newest valid version of each key, with all its columns unchanged.

    The winner has the largest cursor, ties going to the later landing; rows
    still tied are interchangeable. Invalid rows never win.
    """
    cols = changes.columns
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct(F.col(f"`{cursor}`"), F.col("landed_at"))
    valid = reduce(Column.__and__, [is_valid(f"`{k}`", f"`{cursor}`") for k in keys])
    return (
        changes.where(valid)
        .groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), order).alias("w"))
        .select(*[F.col(f"w.`{c}`").alias(c) for c in cols])
    )


# Candidate fingerprints broadcast into the exact pass when at most this many.
BROADCAST_CANDIDATES = 2_000_000


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two independent hashes of the values (fixed width, equal for equal rows)."""
    cols = [F.col(f"`{c}`") for c in columns]
    return [F.xxhash64(*cols).alias("__h1"), F.hash(*cols).alias("__h2")]


def _candidates_only(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows whose fingerprint is a candidate; broadcast when the candidates are few."""
    small = candidates.count() <= BROADCAST_CANDIDATES
    return rows.join(F.broadcast(candidates) if small else candidates, ["__h1", "__h2"], "left_semi")


def change_duplicates(changes: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column (NULLs equal).

    Two passes keep wide rows out of the big shuffle: fingerprints of every
    row are counted first (a combining aggregate over two hashes), then only
    rows with a repeated fingerprint are grouped by their full values, which
    removes any hash collision. The result is exact.
    """
    cols = changes.columns
    printed = changes.select("*", *_fingerprint(cols))
    candidates = printed.groupBy("__h1", "__h2").count().where(F.col("count") >= 2).select("__h1", "__h2")
    return (
        _candidates_only(printed, candidates)
        .groupBy(*cols)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id", "updated_at", "landed_at", "batch_id", "copies")
    )


def redelivered_changes(changes: DataFrame) -> DataFrame:
    """Row images that landed in two or more distinct batches.

    As in :func:`change_duplicates`, images are first compared by
    fingerprint, and only images whose fingerprint landed in several batches
    are grouped by their full values.
    """
    image = image_columns(changes)
    printed = changes.select("*", *_fingerprint(image))
    candidates = (
        printed.select("__h1", "__h2", "batch_id").distinct()
        .groupBy("__h1", "__h2").count().where(F.col("count") >= 2).select("__h1", "__h2")
    )
    per_batch = _candidates_only(printed, candidates).select(*image, "batch_id").distinct()
    return (
        per_batch.groupBy(*image)
        .agg(
            F.count("*").alias("batches"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("batches") >= 2)
        .select("id", "updated_at", "first_batch", "last_batch", "batches")
    )


def stale_changes(changes: DataFrame, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Valid rows that landed after a newer version of the same key had landed.

    ``newer_updated_at`` is the largest cursor among the key's valid rows
    landed strictly earlier. Computed as a prefix maximum per key over landing
    time, split into landing-time buckets so a hot key spreads over tasks.
    """
    valid = changes.where(is_valid(key, cursor))
    triples = valid.select(key, cursor, "landed_at").distinct()
    per_landing = valid.groupBy(key, "landed_at").agg(F.max(cursor).alias("__u")).withColumn(
        "__t", F.unix_micros("landed_at")
    )
    before = prefix_max_before(per_landing, [key], "__t", "__u", name="newer_updated_at").select(
        key, "landed_at", "newer_updated_at"
    )
    return (
        triples.join(before, [key, "landed_at"], "inner")
        .where(F.col("newer_updated_at") > F.col(cursor))
        .select(key, cursor, "landed_at", "newer_updated_at")
    )


def key_counts(changes: DataFrame, key: str = "id") -> DataFrame:
    """Rows per non-NULL key, repeats included."""
    return changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("changes"))


def hot_keys_top(changes: DataFrame, n: int = 20, key: str = "id") -> DataFrame:
    """The ``n`` keys with the most change rows (ties to the smaller key), ranked."""
    top = key_counts(changes, key).orderBy(F.col("changes").desc(), F.col(key).asc()).limit(n)
    # The ranking window runs over the n rows left after the top-n, so its
    # single partition holds n rows, whatever the feed's size.
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(key).asc()))
    return top.select(key, "changes", rank.cast("int").alias("rank"))


def heavy_hitters(changes: DataFrame, share: float = 0.01, key: str = "id") -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL-key rows, with their counts.

    Counts are exact (a combining aggregate); the total is one aggregate
    value brought to the driver to form the threshold literal.
    """
    counted = changes.where(F.col(key).isNotNull())
    total = counted.count()
    return (
        key_counts(changes, key)
        .where(F.col("changes") >= F.lit(share * total))
        .select(key, F.col("changes").cast("double").alias("approx_changes"))
    )


def landing_volume(changes: DataFrame, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Per landing batch: rows, valid rows, distinct keys and landing span."""
    return changes.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_valid(key, cursor)).alias("valid_rows"),
        F.count_distinct(key).alias("distinct_ids"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def change_latency(changes: DataFrame, late_seconds: float = 3600.0, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Per landing hour: valid rows, mean and max seconds from update to landing,
    and rows later than ``late_seconds``."""
    valid = changes.where(is_valid(key, cursor)).select(
        F.date_trunc("hour", "landed_at").alias("hour_start"),
        seconds_between(F.col(cursor), F.col("landed_at")).alias("latency"),
    )
    return valid.groupBy("hour_start").agg(
        F.count("*").alias("rows"),
        F.avg("latency").alias("mean_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
        F.count_if(F.col("latency") > late_seconds).alias("late_rows"),
    )


def approx_distinct_keys(changes: DataFrame, rsd: float = 0.005, key: str = "id") -> DataFrame:
    """One row: an estimate (HyperLogLog++) of the distinct non-NULL keys."""
    return changes.agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_ids"))


def approx_changed_keys_per_day(changes: DataFrame, rsd: float = 0.005, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Per UTC landing day, an estimate of the distinct keys with valid rows."""
    return (
        changes.where(is_valid(key, cursor))
        .groupBy(F.to_date("landed_at").alias("day"))
        .agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_ids"))
    )


def dedupe_images(changes: DataFrame, image: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct image, keeping its earliest landing.

    Landing order is (``landed_at``, ``batch_id``). Exact repeats and
    re-landed copies collapse; two versions differing in any column stay.
    """
    image = list(image or image_columns(changes))
    first = F.min(F.struct("landed_at", "batch_id"))
    return changes.groupBy(*image).agg(first.alias("f")).select(
        *image, F.col("f.landed_at").alias("landed_at"), F.col("f.batch_id").alias("batch_id")
    )


def quarantine_reasons(changes: DataFrame, fits: Column, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Change rows a replica stream would quarantine, per landing day and reason.

    The reason is the first that applies: ``null_id``, ``null_cursor``, then
    ``value_does_not_fit`` (``fits`` is false: a value the replica type cannot
    hold). ``distinct_ids`` counts the non-NULL ids among those rows.
    """
    reason = (
        F.when(F.col(key).isNull(), "null_id")
        .when(F.col(cursor).isNull(), "null_cursor")
        .when(~fits, "value_does_not_fit")
    )
    return (
        changes.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(F.to_date("landed_at").alias("day"), "reason")
        .agg(F.count("*").alias("rows"), F.count_distinct(key).alias("distinct_ids"))
    )


def version_periods(replica: DataFrame, changes: DataFrame, key: str = "id", cursor: str = "updated_at") -> DataFrame:
    """Every version of every row, with the period in which it was valid.

    Both inputs hold full row images with the same columns; ``changes`` also has
    ``landed_at``. Versions of a key are ordered by the cursor alone, however late
    they landed. Of several with an equal cursor the latest landing counts, and a
    change before a replica row. ``valid_from`` is the version's cursor (NULL for a
    replica row without one, which comes first) and ``valid_to`` that of the next
    version (NULL for the newest), so periods have no gaps and no overlaps.

    The next version is looked up in ranges of the cursor, so a key with very
    many versions is never sorted in one task.
    """
    images = [F.col(f"`{c}`") for c in replica.columns]
    rows = replica.select(*images, F.lit(None).cast("timestamp").alias("__landed"), F.lit(False).alias("__change")).unionByName(
        changes.where(is_valid(key, cursor)).select(*images, F.col("landed_at").alias("__landed"), F.lit(True).alias("__change"))
    )
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in replica.columns if c not in (key, cursor)]), F.struct("__change", "__landed"))
    at = lambda column: F.coalesce(F.unix_micros(column), F.lit(-(2**62)))
    versions = rows.groupBy(key, cursor).agg(latest.alias("__row")).withColumn("__at", at(F.col(cursor)))
    followed = next_order(versions, [key], "__at", name="__next", bounds_of=changes.select(at(F.col(cursor)).alias("__at")))
    columns = [F.col(key) if c == key else F.col("__row")[c].alias(c) for c in replica.columns if c != cursor]
    return followed.select(*columns, F.col(cursor).alias("valid_from"), F.timestamp_micros("__next").alias("valid_to"))
