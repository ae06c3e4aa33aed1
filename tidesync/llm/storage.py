"""Intermediate tables in the cluster's shared folder.

A job that uses a costly result more than once writes it as Parquet and reads
it back. That cuts the lineage, so the loss of an executor never repeats the
work before it, and every executor can read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidesync.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
