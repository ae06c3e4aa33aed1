"""Prepare a corpus for training: filter, deduplicate, mix and pack documents.

``STAGES`` lists the steps in order. Each takes the session, the documents
left so far and the folder of the stored tables. ``run`` applies them all and
writes the documents between two steps to the shared folder, so a lost
executor never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm import line_duplicates, mixing, near_duplicates, packing, queries, toxicity
from tidesync.llm.storage import stored
from tidesync.sources.tables import read_table


#: A document with a smaller share of its text left than this repeats earlier ones and goes as a whole.
LEAST_LEFT = 0.2


def _beside(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that none clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    value = lambda c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c]
    return rows.select(*[changed.get(c, value(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    scored = toxicity.score_documents(_beside(docs), queries.toxicity_model(spark, sf_dir))
    return _restored(scored.where(F.col("score") < toxicity.TOXIC_FROM), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and leave out documents of which hardly anything is left.

    Those are near copies of earlier documents: without this, each would stay as
    the few lines in which it differs.
    """
    before = _beside(docs).withColumn("_size", F.length("text"))
    cleaned = line_duplicates.remove_repeated_lines(before)
    left = cleaned.where((F.col("n_removed") == 0) | (F.length("text") >= F.greatest(LEAST_LEFT * F.col("_size"), F.lit(1))))
    if "n_chars" not in docs.columns:
        return _restored(left, docs)
    return _restored(left, docs, n_chars=F.when(F.col("n_removed") == 0, F.col("_others.n_chars")).otherwise(F.length("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one row of each repeated document."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source comes near its target share."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
