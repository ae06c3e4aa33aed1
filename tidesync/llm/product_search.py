"""Find the vectors with the highest inner products with each query, exactly.

The candidates are put in order of their length and cut into buckets, so the
vectors of a bucket have similar lengths. An inner product is the product of
both lengths and a cosine. Once a query knows ten scores, a bucket can only add
to them with a cosine above a threshold of its own, which falls as its vectors
get longer. That threshold decides how the bucket is searched:

* no cosine is high enough: the bucket is skipped;
* a low threshold: vectors too short to reach the least score are left out;
* a high threshold: vectors at a small angle to the query must also resemble it
  in each single coordinate. The query's largest coordinates are tested, and
  what differs too much in one of them is left out.

Products with all that is left are then computed. Nothing that could be among
the highest is ever left out.

All queries meet the bucket of the longest vectors first. This gives the least
scores for the other buckets, which are searched side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidesync.llm.storage import stored

HIGHEST = 10
BUCKET_VECTORS = 8192
BLOCK_QUERIES = 2048
#: From this cosine on, single coordinates rule out enough vectors to be worth testing.
COORDINATES_FROM = 0.5
COORDINATES = 4
#: Bounds are loosened by this much, so that rounding never rules a vector out.
SLACK = 1e-9

FOUND = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, numbers): each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without an id. Numbers beyond a bigint become its ends.
    """
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("numbers"))


def _products(rows: np.ndarray, query: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products of whole numbers; ``most`` bounds the size of any of them."""
    if most < 2**53:
        return (rows @ query).astype(np.int64)
    asked = [int(x) for x in query]
    exact = [sum(int(x) * y for x, y in zip(row, asked, strict=True)) for row in rows]
    return np.array([min(max(x, _LONG.min), _LONG.max) for x in exact], np.int64)


class Bucket:
    """Vectors of similar length, the longest first."""

    def __init__(self, ids: np.ndarray, numbers: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, -lengths))
        self.ids, self.numbers, self.lengths = ids[order], numbers[order], lengths[order]
        self.unit = (self.numbers / np.maximum(self.lengths, 1e-300)[:, None]).T.copy()

    def near(self, query: np.ndarray, length: float, least: float | None) -> np.ndarray | slice:
        """The rows whose product with ``query`` may reach ``least``."""
        if least is None or least <= 0 or length == 0:
            return slice(None)
        cosine = least / (length * self.lengths[0]) * (1 - SLACK) if self.lengths[0] else np.inf
        if cosine > 1:
            return slice(0, 0)
        long_enough = int(np.searchsorted(-self.lengths, -(least / length) * (1 - SLACK), "right"))
        if cosine < COORDINATES_FROM:
            return slice(0, long_enough)
        direction = np.clip(query / length, -1, 1)
        keep, reach = np.ones(long_enough, bool), np.arccos(cosine)
        for c in np.argsort(-np.abs(direction))[:COORDINATES]:
            angle = np.arccos(direction[c])
            most, fewest = np.cos(max(0.0, angle - reach)), np.cos(min(np.pi, angle + reach))
            keep &= (self.unit[c, :long_enough] <= most + SLACK) & (self.unit[c, :long_enough] >= fewest - SLACK)
        return np.flatnonzero(keep)

    def highest(self, query_id: int, query: np.ndarray, length: float, least: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest products, ties to the smaller id; the query's own id is left out."""
        rows = self.near(query, length, least)
        ids = self.ids[rows]
        scores = _products(self.numbers[rows], query, length * self.lengths[0] * (1 + SLACK))
        fits = ids != query_id if least is None else (ids != query_id) & (scores >= least)
        ids, scores = ids[fits], scores[fits]
        if len(scores) > k:
            fits = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            ids, scores = ids[fits], scores[fits]
        best = np.lexsort((ids, ~scores))[:k]
        return ids[best], scores[best]


def _searched(queries: DataFrame, buckets: DataFrame, blocks: int, k: int) -> DataFrame:
    """The highest scores of every query in every bucket that it is sent to.

    ``queries`` holds a row per query and bucket, with the least score that counts.
    """

    def search(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].combine_chunks()
        asked, bucket = rows.filter(asks), rows.filter(pc.invert(asks))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(bucket):
            matrix = lambda t: pc.list_flatten(t["numbers"]).to_numpy().astype(np.float64).reshape(len(t), -1)
            of = Bucket(bucket["vec_id"].to_numpy(), matrix(bucket), bucket["length"].to_numpy())
            ids, numbers, lengths, least = asked["vec_id"].to_numpy(), matrix(asked), asked["length"].to_numpy(), asked["least"].to_pylist()
            for i, query_id in enumerate(ids.tolist()):
                near, scores = of.highest(query_id, numbers[i], lengths[i], least[i], k)
                found.append((np.full(len(near), query_id), near, scores))
        return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)})

    columns = ["size", "bucket", "block", "vec_id", "numbers", "length", "least", "asks"]
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = queries.withColumn("asks", F.lit(True)).select(*columns).union(
        buckets.withColumns({"block": every, "least": F.lit(None).cast("long"), "asks": F.lit(False)}).select(*columns)
    )
    return sides.groupBy("size", "bucket", "block").applyInArrow(search, FOUND)


def highest_products(queries: DataFrame, candidates: DataFrame, k: int = HIGHEST, bucket: int = BUCKET_VECTORS, block: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the highest inner products with each query.

    Both tables have vec_id and numbers, an array of whole numbers (see
    :func:`whole_numbers`). Equal scores go to the smaller vec_id first.
    Candidates with the query's own id never count; a query with fewer than
    ``k`` others gets them all. Only vectors with the same number of components
    meet. Of several queries with one id the smallest vector is asked, while
    each candidate row counts, repeated ones too. Scores beyond a bigint become
    its ends, and components are exact up to 2^53. Without queries or candidates
    there are no rows.
    """
    numbers = F.col("numbers")
    length = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    measured = lambda table: table.select("vec_id", "numbers", F.size("numbers").alias("size"), length.alias("length"))

    n_buckets = candidates.count() // bucket + 1
    ordered = measured(candidates).repartitionByRange(n_buckets, "size", F.desc("length"), "vec_id")
    buckets = stored(ordered.withColumn("bucket", F.spark_partition_id()), "vectors-by-length")
    asked = stored(measured(queries.groupBy("vec_id").agg(F.min("numbers").alias("numbers"))), "asked-vectors")
    blocks = asked.count() // block + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    spans = buckets.groupBy("size", "bucket").agg(F.max("length").alias("longest"))
    firsts = spans.groupBy("size").agg(F.min("bucket").alias("first"))
    first = stored(_searched(asked.join(firsts.withColumnRenamed("first", "bucket"), "size").withColumn("least", F.lit(None).cast("long")), buckets.join(firsts, "size").where("bucket = first"), blocks, k), "first-scores")

    least = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    rest = spans.join(firsts, "size").where("bucket != first").select("size", "bucket", "longest")
    reaches = F.col("least").isNull() | (F.col("least") <= F.col("length") * F.col("longest") * (1 + SLACK))
    sent = asked.join(least, "vec_id", "left").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    others = _searched(sent.join(rest, ["size", "bucket"]).where(reaches), buckets.join(firsts, "size").where("bucket != first"), blocks, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
