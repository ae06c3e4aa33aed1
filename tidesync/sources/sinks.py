"""Writing replicas: create, append, versioned overwrite, and database stages.

A replica stored as files is never overwritten in place: a plan that reads
the current version while writing the next one would destroy its own input.
Each write goes to a fresh version folder under the store's root, and the run
log row that names the folder publishes it (see :mod:`tidesync.sources.runlog`).
A crash before that append leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidesync.operators.transform import align_to, merged_schema
from tidesync.sources.tables import path_exists


def nullable(schema: T.StructType) -> T.StructType:
    """The same fields, all nullable (replicas carry no NOT NULL constraints)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet at ``path`` unless an earlier attempt committed there.

    For per-batch outputs of a stream that may be replayed: a committed
    folder (with ``_SUCCESS``) is kept as it is; otherwise the rows are
    appended, which adds to whatever an interrupted attempt left uncommitted
    and deletes nothing. Returns whether this call wrote.
    """
    if path_exists(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    df.write.mode("append").parquet(path)
    return True


def create_replica(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Create the table at ``path`` from the batch's schema unless it exists.

    An empty batch still creates the table with its columns. An existing
    table is left untouched (save mode ``ignore``).
    """
    df.write.mode("ignore").format(fmt).options(**(options or {})).save(path)


def read_replica(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a replica folder; with ``schema``, files lacking a column read it as NULL."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_append(target: DataFrame, batch: DataFrame, path: str) -> T.StructType:
    """Append ``batch`` to the table at ``path`` without merging or rewriting.

    ``target`` is the table as currently read. Batch columns the table lacks
    are added (old files read them as NULL); table columns the batch lacks are
    written as NULL. Returns the table's schema after the append, to read it
    back with :func:`read_replica`.
    """
    schema = nullable(merged_schema(target.schema, batch.schema))
    align_to(batch, schema).write.mode("append").parquet(path)
    return schema


class ReplicaStore:
    """Versioned replica folders: ``<root>/<target_table>/v<micros>-<id>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def new_location(self, target_table: str) -> str:
        return f"{self.root}/{target_table}/v{time.time_ns() // 1000}-{uuid.uuid4().hex[:12]}"

    def write_version(self, df: DataFrame, target_table: str) -> str:
        """Write ``df`` as a new version and return its location (not yet published)."""
        location = self.new_location(target_table)
        df.write.mode("errorifexists").parquet(location)
        return location


def write_overwrite(current: DataFrame, batch: DataFrame, store: ReplicaStore, target_table: str) -> tuple[str, T.StructType]:
    """Replace all rows of a replica while keeping its definition.

    The new version holds exactly the batch rows, projected on the replica's
    columns (those the batch lacks are NULL) followed by new batch columns.
    It is written to a new location; the caller publishes it.
    """
    schema = nullable(merged_schema(current.schema, batch.schema))
    location = store.write_version(align_to(batch, schema), target_table)
    return location, schema


def stage_tables(
    upserts: DataFrame,
    deletes: DataFrame,
    jdbc_url: str,
    stage_prefix: str,
    properties: dict | None = None,
    batchsize: int = 5000,
) -> tuple[str, str]:
    """Bulk-write the upsert rows and vanished keys into two emptied stage tables.

    Stages are replaced with ``truncate`` so an existing definition is reused.
    Returns the two stage table names.
    """
    props = dict(properties or {})
    rows_table, keys_table = f"{stage_prefix}_rows", f"{stage_prefix}_keys"
    for df, name in ((upserts, rows_table), (deletes, keys_table)):
        (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("truncate", "true")
            .option("url", jdbc_url)
            .option("dbtable", name)
            .option("batchsize", batchsize)
            .options(**props)
            .save()
        )
    return rows_table, keys_table


def _quoted(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def apply_stages_sql(target: str, rows_table: str, keys_table: str, key: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Statements that apply the stages to a database target in one transaction.

    Standard ``MERGE`` for the upserts (every staged column overwritten on a
    match), then a ``DELETE`` of the staged vanished keys.
    """
    key, columns = [_quoted(k) for k in key], [_quoted(c) for c in columns]
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    non_key = [c for c in columns if c not in key]
    update = ", ".join(f"{c} = s.{c}" for c in non_key)
    insert_cols = ", ".join(columns)
    insert_vals = ", ".join(f"s.{c}" for c in columns)
    merge = f"MERGE INTO {target} t USING {rows_table} s ON {on} "
    if non_key:
        merge += f"WHEN MATCHED THEN UPDATE SET {update} "
    merge += f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    delete_on = " AND ".join(f"{target}.{k} = k.{k}" for k in key)
    delete = f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {keys_table} k WHERE {delete_on})"
    return [merge, delete]
