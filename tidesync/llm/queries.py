"""The operators of this package, applied to whole stored tables with production parameters.

Every function takes the session and the folder of the tables and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.llm import embedding_links, licenses, line_duplicates, main_text, mixing, near_duplicates, packing, product_search, quality, toxicity, warc
from tidesync.session import new_work_dir
from tidesync.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that training never sees, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, with a mark on those held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(documents, toxicity_model(spark, folder))
    predicted = (F.col("score") >= toxicity.TOXIC_FROM).cast("int")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the adaptive quality rules for every document."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, log unreadable parts and list what the archives hold."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path), new_work_dir(spark, "archive-gaps"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    return embedding_links.link_vectors(read_table(spark, folder, "embeddings"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_duplicates.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into windows of 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def highest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in units of 1/1024."""
    vectors = product_search.whole_numbers(read_table(spark, folder, "embeddings"), 1024)
    return product_search.highest_products(vectors.where("vec_id % 100 = 0"), vectors)
