"""Database sources and targets over JDBC.

* :func:`read_catalog_jdbc` reads the four ``information_schema`` views of one
  source into the catalog shape the planner uses (alias in front).
* :func:`read_table_jdbc` reads a source table with a fetch size, optionally
  as parallel ranges of a numeric or time column; ranges come from
  :func:`tidesync.operators.sampling.partition_bounds` or from the caller.
* :func:`apply_stages` applies staged upserts and vanished keys to a database
  target in one transaction (see :func:`tidesync.sources.sinks.stage_tables`).

Filters and column lists applied to the returned DataFrames are pushed into
the source query by Spark's JDBC reader; cast watermark literals to the
cursor's type (never the column) so the comparison stays pushable.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.sources.tables import Catalog

# Rows fetched per round trip, and rows per insert batch.
FETCH_SIZE = 10_000
WRITE_BATCH = 5_000

_CATALOG_QUERIES = {
    "tables": "SELECT table_schema, table_name, table_type FROM information_schema.tables",
    "columns": (
        "SELECT table_schema, table_name, column_name, ordinal_position, data_type, is_nullable "
        "FROM information_schema.columns"
    ),
    "constraints": (
        "SELECT table_schema, table_name, constraint_name, constraint_type FROM information_schema.table_constraints"
    ),
    "key_columns": (
        "SELECT table_schema, table_name, constraint_name, column_name, ordinal_position "
        "FROM information_schema.key_column_usage"
    ),
}


def _reader(spark: SparkSession, url: str, properties: dict | None):
    return spark.read.format("jdbc").option("url", url).option("fetchsize", FETCH_SIZE).options(**(properties or {}))


def read_catalog_jdbc(
    spark: SparkSession, alias: str, url: str, config: DataFrame, properties: dict | None = None
) -> Catalog:
    """The catalog of one source, each view tagged with the lower-cased alias."""
    parts = {}
    for name, query in _CATALOG_QUERIES.items():
        df = _reader(spark, url, properties).option("query", query).load()
        df = df.select(F.lit(alias.lower()).alias("source_alias"), *[F.col(c).alias(c.lower()) for c in df.columns])
        if "ordinal_position" in df.columns:
            df = df.withColumn("ordinal_position", F.col("ordinal_position").cast("int"))
        parts[name] = df
    return Catalog(config, parts["tables"], parts["columns"], parts["constraints"], parts["key_columns"])


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A source table over JDBC; with a partition column, read as parallel ranges.

    Ranges of a JDBC read share no snapshot: cap a parallel delta read at a
    maximum cursor taken beforehand, and stage it before further use.
    """
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions or 16)
        )
    return reader.load()


def sql_literal(value: object) -> str:
    """A SQL literal for a range bound: numbers bare, others quoted and escaped."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float, decimal.Decimal)):
        return str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return "TIMESTAMP '" + value.isoformat(sep=" ") + "'"
    if isinstance(value, dt.date):
        return "DATE '" + value.isoformat() + "'"
    return "'" + str(value).replace("'", "''") + "'"


def range_predicates_sql(column: str, bounds: Sequence[tuple[int, object, object]]) -> list[str]:
    """One ``WHERE`` text per ``(part, lower, upper)`` range: ``lower <= c < upper``.

    Open at both ends, so every non-NULL value falls in exactly one range;
    rows with a NULL column go to the first range.
    """
    predicates = []
    for i, (_, low, high) in enumerate(bounds):
        conds = []
        if low is not None:
            conds.append(f"{column} >= {sql_literal(low)}")
        if high is not None:
            conds.append(f"{column} < {sql_literal(high)}")
        text = " AND ".join(conds) or "1 = 1"
        if i == 0:
            text = f"({text}) OR {column} IS NULL"
        predicates.append(text)
    return predicates


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    bounds: Sequence[tuple[int, object, object]],
    properties: dict | None = None,
) -> DataFrame:
    """A source table read as one task per ``(part, lower, upper)`` range.

    Each range becomes a predicate ``lower <= column < upper`` (open at the
    ends; NULLs go to the first range), so every row falls in exactly one task.
    """
    predicates = range_predicates_sql(column, bounds)
    props = {"fetchsize": str(FETCH_SIZE), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def apply_stages(
    spark: SparkSession,
    url: str,
    statements: Sequence[str],
    user: str | None = None,
    password: str | None = None,
) -> None:
    """Run the statements that apply staged changes in one database transaction.

    Executed from the Spark driver through ``java.sql`` on the session's JVM;
    any failure rolls the whole transaction back.
    """
    jvm = spark.sparkContext._jvm
    conn = (
        jvm.java.sql.DriverManager.getConnection(url, user, password)
        if user is not None
        else jvm.java.sql.DriverManager.getConnection(url)
    )
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
