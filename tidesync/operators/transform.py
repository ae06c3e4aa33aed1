"""Row-preserving transforms of a batch on its way into a replica.

All of these are projections or filters, so Catalyst folds them into the scan
and the surrounding stage: the watermark filter and column lists reach the
source reader, and nothing runs outside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.values import conform_value, replica_type
from tidesync.functions.watermark import cursor_text, watermark_literal

LINEAGE_COLUMNS = ("_etl_synced_at", "_etl_source_alias", "_etl_source_schema", "_etl_source_table")


class CaseCollisionError(ValueError):
    """Two column names of a batch are equal once lower-cased."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values are untouched.

    Dots in names are kept literally. Names that collide once lower-cased
    cannot be held by one replica and raise :class:`CaseCollisionError`.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise CaseCollisionError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def add_lineage(
    df: DataFrame,
    source_alias: str,
    source_schema: str,
    source_table: str,
    synced_at: datetime | None = None,
) -> DataFrame:
    """Append load time and origin to every row.

    ``synced_at`` defaults to the query's current time. Schema and table keep
    their original case. A source column already named like a lineage column
    is overwritten.
    """
    when = F.current_timestamp() if synced_at is None else F.lit(synced_at).cast(T.TimestampType())
    return df.withColumns(
        {
            "_etl_synced_at": when,
            "_etl_source_alias": F.lit(source_alias),
            "_etl_source_schema": F.lit(source_schema),
            "_etl_source_table": F.lit(source_table),
        }
    )


def conform_types(df: DataFrame) -> DataFrame:
    """Bring every column to its replica type; complex values become JSON text."""
    return df.select(*[conform_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def conform_to_replica(df: DataFrame, replica_schema: T.StructType) -> DataFrame:
    """Cast a conformed batch onto an existing replica's column types.

    Columns are matched by name (both sides lower-cased already). Columns the
    replica lacks keep their own replica type. Values that do not fit the
    replica type fail the cast under ANSI mode; check them beforehand with
    :func:`type_fit_violations`.
    """
    existing = {f.name: f.dataType for f in replica_schema.fields}
    out = []
    for f in df.schema.fields:
        target = existing.get(f.name)
        col = F.col(f"`{f.name}`")
        if target is not None and target != f.dataType:
            col = (F.to_json(col) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else col).cast(target)
        out.append(col.alias(f.name))
    return df.select(*out)


def incremental_extract(df: DataFrame, cursor: str, watermark: str | None, upper: str | None = None) -> DataFrame:
    """Rows whose cursor is strictly above the watermark; all rows without one.

    The watermark text is read in the cursor's own type and compared as a
    typed literal, so the filter is pushed into the source scan. Rows with a
    NULL cursor never pass a watermark.

    ``upper`` (watermark text) caps the delta at ``cursor <= upper``: when a
    source is read as parallel ranges that share no snapshot, a cap taken
    before the read makes every range see the same delta. Without a
    watermark, rows with a NULL cursor are still included.
    """
    col = F.col(f"`{cursor}`")
    cursor_type = df.schema[cursor].dataType
    out = df
    if watermark is not None:
        out = out.where(col > watermark_literal(watermark, cursor_type))
    if upper is not None:
        capped = col <= watermark_literal(upper, cursor_type)
        out = out.where(capped if watermark is not None else (capped | col.isNull()))
    return out


def high_watermark(delta: DataFrame, cursor: str, previous: str | None) -> DataFrame:
    """One row: the delta's largest cursor as watermark text, else ``previous``.

    The maximum is taken in the cursor's own type, then written as text.
    """
    cursor_type = delta.schema[cursor].dataType
    return delta.agg(
        F.lit(cursor).alias("incremental_column"),
        F.coalesce(cursor_text(F.max(F.col(f"`{cursor}`")), cursor_type), F.lit(previous).cast("string")).alias(
            "last_value"
        ),
    )


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key tuple now present, read from the key columns only."""
    return df.select(*[F.col(f"`{k}`") for k in key]).distinct()


def evolve_schema(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """Widen ``target`` with the batch columns it lacks, NULL on existing rows.

    Columns are matched by lower-cased name. Existing columns keep their
    position and type; columns dropped at the source stay. New columns take
    their replica type and go after the existing ones, in batch order.
    """
    have = {c.lower() for c in target.columns}
    added = [
        F.lit(None).cast(replica_type(f.dataType)).alias(f.name.lower())
        for f in batch_schema.fields
        if f.name.lower() not in have
    ]
    if not added:
        return target
    return target.select(*[F.col(f"`{c}`") for c in target.columns], *added)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same order, missing columns NULL of the right type."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def merged_schema(target: T.StructType, batch: T.StructType) -> T.StructType:
    """Target fields in order, then batch fields the target lacks (replica types)."""
    have = {f.name for f in target.fields}
    extra = [T.StructField(f.name, replica_type(f.dataType), True) for f in batch.fields if f.name not in have]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in target.fields] + extra)


def _fits(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """True when ``value`` survives a cast to ``target`` with its value intact."""
    if isinstance(target, T.StringType) or source == target:
        return F.lit(True)
    if isinstance(source, (T.ArrayType, T.MapType, T.StructType)):
        return F.lit(True) if isinstance(target, T.StringType) else value.isNull()
    cast = value.try_cast(target)
    return value.isNull() | (cast.isNotNull() & (cast.cast(source) == value))


def type_fit_violations(batch: DataFrame, replica_schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Values of ``batch`` that an existing replica column cannot hold.

    Columns are matched by lower-cased name. One row per (key, column) whose
    value would overflow or change when cast to the replica type; ``value``
    is the source value as text. One pass over the batch: each row yields an
    array of its violations, which is exploded.
    """
    existing = {f.name.lower(): f.dataType for f in replica_schema.fields}
    checks = []
    for f in batch.schema.fields:
        target = existing.get(f.name.lower())
        if target is None:
            continue
        value = F.col(f"`{f.name}`")
        fits = _fits(value, f.dataType, target)
        if fits is not None:
            checks.append(
                F.when(~fits, F.struct(F.lit(f.name.lower()).alias("column_name"), value.cast("string").alias("value")))
            )
    if not checks:
        checks = [F.lit(None).cast("struct<column_name:string,value:string>")]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (
        batch.select(*[F.col(f"`{k}`") for k in key], F.explode(found).alias("v"))
        .select(*[F.col(f"`{k}`") for k in key], "v.column_name", "v.value")
    )


def schema_diff(spark, source: T.StructType, replica: T.StructType, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns whose presence or type differs between a source and its replica.

    Compares schemas (metadata, not rows): ``added`` (source only),
    ``dropped`` (replica only), ``retyped`` (both, different types). Type names
    are Spark's simple strings such as ``decimal(14,2)`` or ``array<string>``.
    """
    src = {f.name.lower(): f.dataType.simpleString() for f in source.fields}
    rep = {f.name.lower(): f.dataType.simpleString() for f in replica.fields if f.name not in exclude}
    rows = []
    for name in list(src) + [n for n in rep if n not in src]:
        s, r = src.get(name), rep.get(name)
        if s is not None and r is None:
            rows.append((name, "added", s, None))
        elif s is None and r is not None:
            rows.append((name, "dropped", None, r))
        elif s != r:
            rows.append((name, "retyped", s, r))
    schema = "column_name string, change string, source_type string, replica_type string"
    return spark.createDataFrame(rows, schema)
