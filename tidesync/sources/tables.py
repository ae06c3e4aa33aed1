"""Reading stored tables: a folder holding one Parquet dataset per table name.

Catalog snapshots, source extracts, replicas, change feeds and the run log
are all addressed as ``<folder>/<name>.parquet``. Readers return lazy
DataFrames; filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (all files, recursively)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run, such as its stage."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over table ``name`` of ``folder``, with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


#: Column in which the stream keeps the landing time of a replica row; readers of a replica drop it.
LANDED = "_etl_landed_at"


@dataclass(frozen=True)
class TableRef:
    """A source table: alias (lower case), schema and table as in the catalog."""

    source_alias: str
    source_schema: str
    source_table: str

    @property
    def target_table(self) -> str:
        """Replica name: parts lower-cased, non-alphanumerics replaced by ``_``."""
        parts = (self.source_alias, self.source_schema, self.source_table)
        return "_".join(regex.sub(r"[^\p{L}\p{N}]", "_", p.lower()) for p in parts)


@dataclass(frozen=True)
class Catalog:
    """Source configuration and the four catalog tables of every source."""

    config: DataFrame
    tables: DataFrame
    columns: DataFrame
    constraints: DataFrame
    key_columns: DataFrame


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The catalog snapshot stored in ``folder``."""
    return Catalog(
        config=read_table(spark, folder, "source_config"),
        tables=read_table(spark, folder, "src_tables"),
        columns=read_table(spark, folder, "src_columns"),
        constraints=read_table(spark, folder, "src_constraints"),
        key_columns=read_table(spark, folder, "src_key_columns"),
    )


def folder_source(spark: SparkSession, root: str):
    """A source reader for extracts laid out as ``<root>/<alias>/<schema>/<table>.parquet``.

    Returns a function of a table reference (with ``source_alias``,
    ``source_schema`` and ``source_table``) that reads that table lazily; a
    missing extract raises when read, which fails only that table.
    """

    def read(ref) -> DataFrame:
        folder = f"{root.rstrip('/')}/{ref.source_alias}/{ref.source_schema}"
        return read_table(spark, folder, ref.source_table)

    return read
