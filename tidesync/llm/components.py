"""Connected components of a link table, by alternating star operations.

Each round points every node at the smallest node among its neighbours, first
for the larger neighbours, then for the smaller ones, until the links form
stars. All rounds are joins and aggregates over the links; the links are
written to the shared folder after every round, and nothing but a count comes
back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.llm.storage import stored


def _centres(links: DataFrame) -> DataFrame:
    """The smallest id among each node and its neighbours; links are (node, near)."""
    return links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("centre"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "near").union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    moved = both.join(_centres(both), "node").where("near > node")
    return moved.select(F.col("near").alias("node"), F.col("centre").alias("near")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Here every link already runs from the larger to the smaller node."""
    joined = links.join(_centres(links), "node")
    moved = joined.select(F.explode(F.array("node", "near")).alias("node"), F.col("centre").alias("near"))
    return moved.where("node > near").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in a link; component is its smallest id.

    ``links`` has two bigint columns, in any direction, repeats allowed. Links
    of a node to itself and links with a null add nothing. No links give an
    empty table.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(),
        "links",
    )
    mark = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or found[0] == 0:
            break
        mark = tuple(found)
        stars = stored(_small_star(_large_star(stars)), "links")
    hubs = stars.select(F.col("near").alias("id")).distinct()
    return stars.select(F.col("node").alias("id"), F.col("near").alias("component")).union(hubs.select("id", F.col("id").alias("component")))
