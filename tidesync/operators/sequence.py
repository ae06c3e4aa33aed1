"""Per-group sequential computations that stay balanced when one group is hot.

A plain ``Window.partitionBy(group).orderBy(order)`` sends every row of a group
to one task. When one table or one invoice holds a third of all rows, that task
holds a third of the data. The helpers here cut each group's order range into
buckets (global ranges of the order column), work inside ``(group, bucket)``
partitions, and carry what earlier buckets contribute through a small table
of per-bucket summaries:

* :func:`prefix_sums` -- running sums (inclusive and exclusive) and row numbers
* :func:`previous_row` -- the previous row's values within a group
* :func:`prefix_max_before` -- the largest value among strictly earlier rows
* :func:`next_order` -- the order value of the next row within a group
* :func:`top_k_per_group` -- a salted two-round top-k per group

The per-bucket summary holds one row per (group, bucket), so its size is
bounded by groups x buckets, not by rows. Joining it back shares the
``(group, bucket)`` partitioning with the in-bucket window, so the data is
shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
_B = "__bucket"


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join per-bucket summaries back to the rows, NULL keys matching NULL."""
    renamed = summary.select(*[F.col(c).alias(f"__k_{c}") if c in keys else F.col(c) for c in summary.columns])
    cond = [rows[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return rows.join(renamed, cond, "inner").drop(*[f"__k_{k}" for k in keys])


def _with_bucket(df: DataFrame, order: str, buckets: int, bounds_of: DataFrame | None = None) -> DataFrame:
    """Add a bucket number: ranges of the numeric ``order`` column with about equal rows.

    The bounds are approximate quantiles, so gaps in the numbers do not matter. Ranges
    preserve order: every row of bucket b precedes every row of bucket b + 1. They are
    taken from ``bounds_of`` if given: a stored table with about the same values, when
    computing ``df`` twice would cost more.
    """
    found = (df if bounds_of is None else bounds_of).agg(F.percentile_approx(order, [i / buckets for i in range(1, buckets)], 20 * buckets)).first()[0]
    bounds = sorted({float(x) for x in found or ()})
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=order, outputCol=_B)
    return cut.transform(df).withColumn(_B, F.col(_B).cast("long")) if bounds else df.withColumn(_B, F.lit(0).cast("long"))


def prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Mapping[str, Column],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add, per group in ``order`` order (unique within a group):

    * ``<name>`` -- the running sum of ``values[name]`` up to and including the row
    * ``<name>_before`` -- the same, excluding the row
    * ``rn`` -- the row's 1-based position in its group
    """
    group = list(group)
    vals = dict(values)
    vals["rn"] = F.lit(1).cast("long")
    staged = _with_bucket(df, order, buckets).withColumns({f"__v_{k}": v for k, v in vals.items()})
    per_bucket = staged.groupBy(*group, _B).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in vals])
    bucket_order = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group,
        _B,
        *[F.coalesce(F.sum(f"__t_{k}").over(bucket_order), F.lit(0)).alias(f"__o_{k}") for k in vals],
    )
    inside = Window.partitionBy(*group, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = _join_back(staged, offsets, [*group, _B])
    out = joined.withColumns({k: F.col(f"__o_{k}") + F.sum(f"__v_{k}").over(inside) for k in vals})
    out = out.withColumns({f"{k}_before": F.col(k) - F.col(f"__v_{k}") for k in vals if k != "rn"})
    drop = [_B] + [f"__v_{k}" for k in vals] + [f"__o_{k}" for k in vals]
    return out.drop(*drop)


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    columns: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><column>``: the values of the previous row in the group.

    The first row of a group has NULLs there, and ``<prefix>exists`` is false.
    Inside a bucket the previous row comes from a window; the first row of a
    bucket takes the last row of the nearest earlier non-empty bucket.
    """
    group = list(group)
    cols = list(columns)
    staged = _with_bucket(df, order, buckets)
    last_of_bucket = staged.groupBy(*group, _B).agg(
        F.max_by(F.struct(F.lit(True).alias("__exists"), *[F.col(c) for c in cols]), F.col(order)).alias("__last")
    )
    carry = last_of_bucket.select(
        *group, _B, F.lag("__last").over(Window.partitionBy(*group).orderBy(_B)).alias("__carry")
    )
    inside = Window.partitionBy(*group, _B).orderBy(order)
    joined = _join_back(staged, carry, [*group, _B])
    row_in_bucket = F.row_number().over(inside)
    local_prev = F.lag(F.struct(F.lit(True).alias("__exists"), *[F.col(c) for c in cols])).over(inside)
    prev = F.when(row_in_bucket == 1, F.col("__carry")).otherwise(local_prev)
    out = joined.withColumn("__prev", prev)
    out = out.withColumns({f"{prefix}{c}": F.col("__prev")[c] for c in cols})
    out = out.withColumn(f"{prefix}exists", F.coalesce(F.col("__prev")["__exists"], F.lit(False)))
    return out.drop(_B, "__carry", "__prev")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    salts: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank`` 1..k.

    Two rounds: the top ``k`` per (group, salt), then the top ``k`` of those
    per group. Each round's window holds at most the rows of one salt slice
    or ``k * salts`` candidates, so a hot group is spread over many tasks.
    ``order`` must be a total order (end it with a unique column).
    """
    group = list(group)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    first = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order))
    ).where(F.col("__r") <= k)
    second = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return second.where(F.col("rank") <= k).drop("__salt", "__r")


def prefix_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    buckets: int = DEFAULT_BUCKETS,
    name: str = "max_before",
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the group with a
    strictly smaller ``order`` (rows must be unique on group and order).

    Earlier buckets contribute their maximum through the per-bucket summary;
    inside a bucket a window over the preceding rows does the rest.
    """
    group = list(group)
    staged = _with_bucket(df, order, buckets)
    per_bucket = staged.groupBy(*group, _B).agg(F.max(value).alias("__bmax"))
    earlier = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, _B, F.max("__bmax").over(earlier).alias("__carry"))
    inside = Window.partitionBy(*group, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = _join_back(staged, offsets, [*group, _B])
    local = F.max(value).over(inside)
    out = joined.withColumn(
        name,
        F.when(local.isNull(), F.col("__carry"))
        .when(F.col("__carry").isNull(), local)
        .otherwise(F.greatest(local, F.col("__carry"))),
    )
    return out.drop(_B, "__carry")


def next_order(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    buckets: int = DEFAULT_BUCKETS,
    name: str = "next_order",
    bounds_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the ``order`` value of the next row of the group, NULL for the last.

    Rows must be unique on group and order. The last row of a bucket takes the
    first value of the nearest later bucket that is not empty. ``bounds_of`` may
    name a table with the same ``order`` column to take the bucket bounds from.
    """
    group = list(group)
    staged = _with_bucket(df, order, buckets, bounds_of)
    first = staged.groupBy(*group, _B).agg(F.min(order).alias("__first"))
    carry = first.select(*group, _B, F.lead("__first").over(Window.partitionBy(*group).orderBy(_B)).alias("__carry"))
    following = F.lead(order).over(Window.partitionBy(*group, _B).orderBy(order))
    joined = _join_back(staged, carry, [*group, _B])
    return joined.withColumn(name, F.coalesce(following, F.col("__carry"))).drop(_B, "__carry")
