"""Mix the sources of a corpus to target weights by repeating documents.

The words of each source are summed, each source gets a target from its
weight, and the repetition rate of a source is its target over its size. A
document is then taken floor(rate) times, plus one more time with a
probability equal to the fraction that is left. The extra copy is drawn from a
hash of the document's id, so a rerun takes the same documents.

For a source with a few long documents a single draw can end far from the
target. So every source is drawn with several seeds at once, in the same
aggregate, and keeps the seed whose total comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, take the weights in turn and share ``share`` times
    all words. A target stops at ``most`` times its source's size; what is
    left over goes to the others by weight. That is a common level per unit of
    weight, found here by running sums over the sources in the order in which
    they reach their limit. One task does that: it has a row per source, not
    per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    left = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every)
    return rows.withColumn("target", F.least(F.coalesce(open_level * F.col("weight"), F.col("limit")), F.col("limit"))).select(
        "source", "source_size", "target"
    )


def _draw(seed: Column | int, doc_id: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the id alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its size, target, whole copies, chance of one more copy, and seed.

    ``sized`` has doc_id, source and size.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = source_targets(totals, weights, share, most).withColumn("copies", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
    plan = stored(plan, "mixing-targets")
    drawn = sized.join(plan.select(F.col("source").alias("of"), "chance"), F.col("source").eqNullSafe(F.col("of")))
    sums = drawn.groupBy("source").agg(
        F.array(*[F.sum(F.when(_draw(k, F.col("doc_id")) < F.col("chance"), F.col("size")).otherwise(0)) for k in range(SEEDS)]).alias("extra")
    )
    joined = plan.join(sums.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    missed = F.transform("extra", lambda x, k: F.struct(F.abs(F.col("copies") * F.col("source_size") + x - F.col("target")).alias("off"), k.alias("seed")))
    return joined.select("source", "source_size", "target", "copies", "chance", F.array_min(missed)["seed"].alias("seed"))


def copies_taken(plan: DataFrame) -> Column:
    """How often a row joined with its source's plan is taken."""
    more = _draw(plan["seed"], F.col("doc_id")) < plan["chance"]
    return plan["copies"] + F.when(more, 1).otherwise(0)


def mix_report(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken from it.

    A null text has no words; a null source is a source of its own; rows that
    repeat an id are each drawn alike; no documents give no rows.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    plan = stored(mixing_plan(sized, weights, share, most), "mixing-plan").withColumnRenamed("source", "of")
    rows = sized.join(plan, sized["source"].eqNullSafe(plan["of"]))
    return rows.select("doc_id", "source", "size", "source_size", "target", copies_taken(plan).alias("copies"), (copies_taken(plan) * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with the input's columns.

    Only ids, sources and sizes are written in between; the texts are read
    once more and never shuffled by source as long as the plan is small. Null
    texts and sources, repeated rows and empty tables count as in
    :func:`mix_report`; a text without words is taken like others of its source.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    plan = stored(mixing_plan(sized, weights, share, most), "mixing-plan").withColumnRenamed("source", "of")
    rows = documents.join(plan, documents["source"].eqNullSafe(plan["of"]))
    times = F.explode(F.array_repeat(F.lit(0), copies_taken(plan).cast("int")))
    return rows.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), times).select("row.*")
