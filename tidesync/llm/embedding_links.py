"""Link near-duplicate vectors by sorting them along random projections.

In each pass every vector gets a row of hash bits, the signs of random
projections. Sorted by these bits, near duplicates mostly stand close to each
other, so each vector is compared with the next few in that order. The number
of passes grows with the number of vectors, so that the share of pairs found
stays the same. Verified pairs of all passes are joined to groups. A large group does not fit into any
window, so the links of every vector are then counted exactly among all
vectors of its group, block by block.

Equal vectors are joined to one with a count before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.components import components
from tidesync.llm.storage import stored

SIMILAR = 0.9
BITS = 48
WINDOW = 32
BLOCK_VECTORS = 512
#: Share of the pairs at the least cosine that the passes together are expected to find.
RECALL = 0.99
MIN_PASSES = 16

_SORTED = "vec_id long, embedding array<float>, size int, sweep int, code long"


def passes_needed(vectors: int, similar: float = SIMILAR, window: int = WINDOW) -> int:
    """Passes that find ``RECALL`` of the pairs with a cosine of ``similar`` among so many vectors.

    One pass finds a pair if both agree in all the bits that it takes to cut
    the vectors into parts of a window's size. The more vectors, the more
    bits, so each pass finds less and more of them are needed.
    """
    agree = 1 - np.arccos(min(similar, 1.0)) / np.pi
    found = agree ** np.log2(max(2.0, vectors / window))
    return max(MIN_PASSES, int(np.ceil(np.log(1 - RECALL) / np.log1p(-found)))) if found < 1 else MIN_PASSES


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _unit_of(rows: pa.RecordBatch | pa.Table, size: int) -> np.ndarray:
    """Unit vectors of rows that all have ``size`` numbers."""
    return _unit(pc.list_flatten(rows["embedding"]).to_numpy().reshape(-1, size))


def _hashed(vectors: DataFrame, passes: int) -> DataFrame:
    """A row per vector and pass with its hash bits as one number."""
    powers = 1 << np.arange(BITS, dtype=np.int64)[::-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit_of(part, size)
                for k in range(passes):
                    if (size, k) not in planes:
                        planes[size, k] = np.random.default_rng((size, k)).standard_normal((size, BITS))
                    code = (unit @ planes[size, k] > 0) @ powers
                    columns = [*part.columns, pa.array(np.full(len(code), k, np.int32)), pa.array(code)]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "size", "sweep", "code"])

    return vectors.select("vec_id", "embedding", "size").mapInArrow(project, _SORTED)


def _compare_neighbours(ordered: DataFrame, similar: float, window: int) -> DataFrame:
    """Similar pairs (a, b) within a window of each partition, and its first and last rows with a null pair."""

    def rows_of(part: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
        empty = pa.nulls(part.num_rows, pa.int64())
        for piece in pa.table({"a": empty, "b": empty, **{c: part[c] for c in part.schema.names}}).to_batches():
            yield piece

    def pairs(a: np.ndarray, b: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        rest = {f.name: pa.nulls(len(a), f.type) for f in schema}
        return pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b), **rest})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen = None, 0
        for batch in batches:
            yield from rows_of(batch.slice(0, max(0, window - seen)))
            seen += batch.num_rows
            old = 0 if before is None else before.num_rows
            rows = pa.Table.from_batches([batch]) if before is None else pa.concat_tables([before, pa.Table.from_batches([batch])])
            rows = rows.combine_chunks()
            before = rows.slice(max(0, rows.num_rows - window))
            sweep, size = rows["sweep"].to_numpy(), rows["size"].to_numpy()
            cuts = np.flatnonzero((np.diff(sweep) != 0) | (np.diff(size) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, rows.num_rows], strict=True):
                part = rows.slice(start, end - start)
                if not part.num_rows:
                    continue
                ids, unit, new = part["vec_id"].to_numpy(), _unit_of(part, int(size[start])), np.arange(start, end) >= old
                for step in range(1, min(window, len(ids) - 1) + 1):
                    near = np.flatnonzero(new[step:] & (np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= similar))
                    if len(near):
                        yield pairs(ids[near], ids[near + step], batch.schema)
        if before is not None:
            last = min(window, max(0, seen - window))
            yield from rows_of(before.slice(before.num_rows - last))

    return ordered.mapInArrow(compare, f"a long, b long, {_SORTED}")


def _window_links(hashed: DataFrame, similar: float, window: int) -> DataFrame:
    """Similar pairs among neighbours in the order of each pass.

    Partitions are compared on their own. Their first and last rows, a
    window's size each, are then put in order once more and compared, so that
    windows reach over the edges.
    """
    order = ["sweep", "size", "code", "vec_id"]
    inside = stored(_compare_neighbours(hashed.repartitionByRange(*order).sortWithinPartitions(*order), similar, window), "vector-windows")
    edges = inside.where("a is null").select("vec_id", "embedding", "size", "sweep", "code")
    across = _compare_neighbours(edges.repartition(1).sortWithinPartitions(*order), similar, window)
    return inside.union(across).where("a is not null").select("a", "b")


def _counted(members: DataFrame, similar: float, block: int) -> DataFrame:
    """For each vector of a group the number of vectors, copies included, that it links with."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["counts"]]
        others = rows[~rows["counts"]]
        linked = _unit(np.stack(own["embedding"])) @ _unit(np.stack(others["embedding"])).T >= similar if len(own) and len(others) else np.zeros((len(own), len(others)), bool)
        linked &= own["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()[None, :]
        return pd.DataFrame({"vec_id": own["vec_id"], "links": linked @ others["copies"].to_numpy()})

    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = ["vec_id", "embedding", "copies", "component"]
    asks = dealt.select(*rows, F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("counts"))
    answers = dealt.select(*rows, every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("counts"))
    found = asks.union(answers).groupBy("component", "i", "j").applyInPandas(count, "vec_id long, links long")
    return found.groupBy("vec_id").agg(F.sum("links").alias("links"))


def link_vectors(embeddings: DataFrame, similar: float = SIMILAR, window: int = WINDOW, block: int = BLOCK_VECTORS) -> DataFrame:
    """Per vector: n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of at least
    ``similar``, ``component_id`` is the smallest vec_id that links reach, and
    ``kept`` marks that vector. Null, empty and zero vectors, and those with
    null or non-finite numbers, link with nothing; neither do vectors of
    different lengths. Columns other than vec_id and embedding are ignored.
    """
    numbers = F.col("embedding")
    usable = numbers.isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    vectors = embeddings.select("vec_id", numbers.cast("array<float>").alias("embedding")).where(usable)
    vectors = vectors.withColumn("same", F.md5(F.concat_ws(",", numbers.cast("array<string>"))))
    first = vectors.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    first = stored(first.withColumn("size", F.size("embedding")), "distinct-vectors")
    hashed = _hashed(first, passes_needed(first.count(), similar, window))
    groups = stored(components(_window_links(hashed, similar, window)), "vector-groups")
    members = first.join(groups.withColumnRenamed("id", "vec_id"), "vec_id")
    counted = _counted(members.select("vec_id", "embedding", "copies", "component"), similar, block)
    known = first.select("same", "vec_id", "copies").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(counted, "vec_id", "left")
    known = known.where("copies > 1 or component is not null")
    known = known.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    found = vectors.select("vec_id", "same").join(known, "same").select(F.col("vec_id").alias("of"), "links", "component").dropDuplicates(["of"])
    component = F.coalesce("component", "vec_id")
    rows = embeddings.select("vec_id").join(found, F.col("vec_id") == F.col("of"), "left")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
