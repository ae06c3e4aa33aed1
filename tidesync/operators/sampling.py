"""Estimates from sketches and samples: read ranges and sampled checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_bounds(df: DataFrame, column: str, parts: int = 16, accuracy: int = 100_000) -> DataFrame:
    """Split ``column``'s range into ``parts`` read ranges of about equal rows.

    Range ``p`` covers ``lower <= value < upper``; the first has no lower
    bound, the last no upper bound, so every value falls in exactly one range.
    The cut points are approximate quantiles (rank error about
    ``rows / accuracy``) from one aggregate; the ranges are then built from
    that one row inside Spark. Suitable as ``lowerBound``/``upperBound``-style
    predicates for a parallel source read.
    """
    cuts = F.percentile_approx(F.col(column), [i / parts for i in range(1, parts)], accuracy)
    one = df.agg(F.array_distinct(cuts).alias("cuts"))
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    rows = one.select("cuts", part)
    n = F.size("cuts")
    lower = F.when((F.col("part") > 0) & (F.col("part") <= n), F.element_at("cuts", F.col("part")))
    upper = F.when(F.col("part") < n, F.element_at("cuts", F.col("part") + 1))
    return rows.where(F.col("part") <= n).select(
        F.col("part").cast("int").alias("part"),
        lower.cast(df.schema[column].dataType).alias("lower"),
        upper.cast(df.schema[column].dataType).alias("upper"),
    )


def range_predicates(bounds: list[tuple[int, object, object]], column: str) -> list[Column]:
    """One filter per read range, for reading a source in parallel slices."""
    out = []
    for _, low, high in bounds:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(column) >= F.lit(low))
        if high is not None:
            cond = cond & (F.col(column) < F.lit(high))
        out.append(cond)
    return out


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row drawn independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


# Resolution of the key-hash draw: a key is drawn when its seeded hash falls
# in the lowest ``fraction`` of this many buckets.
_DRAW_BUCKETS = 1 << 30


def key_drawn(key: Column, fraction: float, seed: int) -> Column:
    """True for keys drawn into a Bernoulli sample of rate ``fraction``.

    The draw depends only on the key and the seed (a seeded 64-bit hash), so
    each key is drawn independently with the given probability, and the same
    keys are drawn on every table that is filtered with it. Two sides of a
    join can thus be sampled before the join, and only the sample shuffles.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_DRAW_BUCKETS))
    return bucket < F.lit(int(fraction * _DRAW_BUCKETS))
