"""Find where two tables differ without exchanging their rows.

Keys are dealt into ranges by a hash. Each side adds up the hashes of its rows per
range, and only these sums are compared. Ranges that differ are divided once more,
so a few changed rows lead to a few small ranges. What a join then has to shuffle
grows with the differences, not with the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.operators.merge import deleted_rows

#: Parts into which all keys, and then each part that differs, are divided.
FANOUT = 1024


def _keys(key: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(f"`{k}`") for k in key])


def _range(key: Sequence[str], level: int) -> Column:
    """The part of a row at a level: 0 for the first division, 1 for the second."""
    return F.pmod(F.shiftrightunsigned(_keys(key), 20 * level), F.lit(FANOUT)).cast("int")


def _unequal(left: DataFrame, right: DataFrame, parts: Sequence[str]) -> DataFrame:
    """The parts whose rows differ; both sides have the columns ``parts`` and ``h``, a hash of the row."""
    total = lambda sign: F.sum(F.col("h").cast("decimal(38,0)") * sign)
    sums = [df.groupBy(*parts).agg(total(sign).alias("sum"), (F.count("*") * sign).alias("n")) for df, sign in ((left, 1), (right, -1))]
    both = sums[0].union(sums[1]).groupBy(*parts).agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    return both.where("sum != 0 or n != 0").select(*parts)


def differing_ranges(left: DataFrame, right: DataFrame, key: Sequence[str], compared: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Both tables, cut to the ranges of keys in which they differ.

    Without ``compared`` only keys count. Values compare in the types of ``left``.
    Rows outside these ranges are equal on both sides, repeated rows included.
    """
    columns = [*key, *compared]
    value = lambda c: F.col(f"`{c}`").cast(left.schema[c].dataType)
    # A NULL leaves a hash as it is, so its place is hashed too.
    row = F.xxhash64(*[value(c) for c in columns], F.concat(*[value(c).isNull().cast("int").cast("string") for c in columns]))
    hashed = [df.select(_range(key, 0).alias("a"), _range(key, 1).alias("b"), row.alias("h")) for df in (left, right)]
    coarse = [r["a"] for r in _unequal(*hashed, ["a"]).collect()]  # at most FANOUT numbers
    fine = _unequal(*[df.where(F.col("a").isin(coarse)) for df in hashed], ["a", "b"])

    def cut(df: DataFrame) -> DataFrame:
        marked = df.where(_range(key, 0).isin(coarse)).withColumns({"__a": _range(key, 0), "__b": _range(key, 1)})
        # At most FANOUT squared pairs of small numbers, so they can be sent to every task.
        pairs = F.broadcast(fine.select(F.col("a").alias("__a"), F.col("b").alias("__b")))
        return marked.join(pairs, ["__a", "__b"], "left_semi").drop("__a", "__b")

    return cut(left), cut(right)


def vanished_keys(replica: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys of the replica that the source no longer has. Equal tables exchange sums alone."""
    columns = [F.col(f"`{k}`") for k in key]
    old, new = differing_ranges(replica.select(*columns), source.select(*columns), key)
    return deleted_rows(old, new, key)
