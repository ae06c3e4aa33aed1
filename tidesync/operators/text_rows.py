"""Rows of many tables in one DataFrame, with their values as text.

Sources hold thousands of mostly small tables. Instead of a job per table, the
operators here work on all of them at once. Each row names its table
(``source_alias``, ``table_schema``, ``table_name``) and carries ``row_values``,
an array of (column_name, value) in column order. Everything that belongs to a
table is an aggregation or a join by table, so one large table spreads over
many tasks and many small ones share a few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.functions.values import conform_value
from tidesync.functions.watermark import cursor_number, cursor_text, number_text
from tidesync.operators.catalog import TABLE_ID

ROW_VALUES = "array<struct<column_name:string,value:string>>"
#: Longer values are told apart by their digest, so that long texts are not shuffled.
LONG_VALUE = 64
#: A table with more rows than this is never gathered in one task.
LARGE_TABLE = 20_000


def value_of(row_values: Column, name: Column) -> Column:
    """The value stored under ``name``, NULL if the row has no such column."""
    return F.get(F.filter(row_values, lambda v: v["column_name"] == name), F.lit(0))["value"]


def lowered(row_values: Column) -> Column:
    """The same values under lower-cased names."""
    return F.transform(row_values, lambda v: F.struct(F.lower(v["column_name"]).alias("column_name"), v["value"].alias("value")))


def names_of(row_values: Column) -> Column:
    """The column names of a row."""
    return F.transform(row_values, lambda v: v["column_name"])


def values_of(row_values: Column, names: Column) -> Column:
    """The values under ``names``, in that order."""
    return F.transform(names, lambda n: value_of(row_values, n))


def reshaped(row_values: Column, names: Column) -> Column:
    """The row with exactly the columns ``names``, NULL where it has none."""
    return F.transform(names, lambda n: F.struct(n.alias("column_name"), value_of(row_values, n).alias("value")))


def as_text_rows(df: DataFrame, source_alias: str, table_schema: str, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a typed table in this form: times and numbers as text, complex values as JSON."""

    def text(field) -> Column:
        value = F.col(f"`{field.name}`")
        return cursor_text(conform_value(value, field.dataType), field.dataType)

    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in fields])
    return df.select(
        F.lit(source_alias).alias("source_alias"),
        F.lit(table_schema).alias("table_schema"),
        F.lit(table_name).alias("table_name"),
        values.alias("row_values"),
    )


def _comparable(value: Column) -> Column:
    """A short text that is equal for equal values only."""
    return F.when(F.length(value) <= LONG_VALUE, value).otherwise(F.concat(F.lit("#"), F.sha2(value, 256)))


def join_tables(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Join every row with the entry of its table, however many rows one table has.

    ``tables`` has one row per table, with its number of rows as ``row_count``.
    A join by table alone would gather each table in one task. So the few
    entries of large tables are sent to the rows, which stay where they are.
    """
    is_large = F.coalesce("row_count", F.lit(0)) > LARGE_TABLE
    large = tables.where(is_large)
    others = rows.join(F.broadcast(large.select(*TABLE_ID)), TABLE_ID, "left_anti").join(tables.where(~is_large), TABLE_ID)
    return rows.join(F.broadcast(large), TABLE_ID).union(others)


def watermark_lag(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """How far the stored watermark of each incremental table trails its source.

    ``plan`` has one row per table with ``incremental_column``, ``cursor_kind``
    and ``last_value`` (NULL if there is no usable one). ``newest_value`` is the
    largest cursor among ``rows``. ``lag_seconds`` is known for time cursors
    only. ``pending_rows`` counts what the next run would load: rows with a
    cursor above the watermark, or all of them without one.
    """
    kind, last = F.col("cursor_kind"), F.col("last_value")
    wanted = plan.select(*TABLE_ID, "incremental_column", "cursor_kind", "last_value", cursor_number(last, kind).alias("last_number"))
    sizes = rows.groupBy(*TABLE_ID).agg(F.count("*").alias("row_count"))
    cursor = join_tables(rows, wanted.join(sizes, TABLE_ID)).select(*TABLE_ID, "cursor_kind", "last_value", "last_number", value_of(F.col("row_values"), F.col("incremental_column")).alias("text"))
    cursor = cursor.withColumn("number", cursor_number(F.col("text"), kind))
    above = last.isNull() | F.when(kind == "text", F.col("text") > last).otherwise(F.col("number") > F.col("last_number"))
    found = cursor.groupBy(*TABLE_ID).agg(
        F.max("number").alias("newest_number"), F.max("text").alias("newest_text"), F.count_if(above).alias("pending_rows")
    )
    newest = F.when(kind == "text", F.col("newest_text")).otherwise(number_text(F.col("newest_number"), kind))
    lag = F.greatest((F.col("newest_number") - F.col("last_number")).cast("double") / 1e6, F.lit(0.0))
    missing = F.col("newest_number").isNull() | F.col("last_number").isNull()
    return wanted.join(found, TABLE_ID, "left").select(
        *TABLE_ID,
        "incremental_column",
        "last_value",
        newest.alias("newest_value"),
        F.when((kind == "time") & ~missing, lag).alias("lag_seconds"),
        F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
    )


def infer_keys(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Columns that identify every row of their table: never NULL and never the same twice.

    Only columns without a NULL are unpivoted and counted per value, so most
    values are never shuffled. ``row_count`` tells a proven key from one that is
    unique by chance.
    """
    column = [*TABLE_ID, "column_name"]
    sizes = rows.groupBy(*TABLE_ID).agg(F.count("*").alias("row_count"))
    filled = rows.select(*TABLE_ID, F.inline("row_values")).groupBy(*column).agg(F.count("value").alias("filled")).join(sizes, TABLE_ID).where("filled = row_count")
    filled = filled.join(tables, TABLE_ID, "left_semi").groupBy(*TABLE_ID, "row_count").agg(F.collect_list("column_name").alias("names"))
    values = join_tables(rows, filled).select(*TABLE_ID, "row_count", F.inline(F.filter("row_values", lambda v: F.array_contains("names", v["column_name"]))))
    counted = values.groupBy(*column, "row_count", _comparable(F.col("value")).alias("value")).agg(F.count("*").alias("n"))
    return counted.groupBy(*column, "row_count").agg(F.max("n").alias("n")).where("n = 1").select(*column, "row_count")


def compare_tables(plan: DataFrame, source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count per table how its source rows and replica rows differ.

    Rows match if they are equal in all columns that both sides hold; each
    matches at most one, so repeated rows count. ``changed`` counts the merge
    keys found on both sides among rows without a match. ``plan`` has one row
    per table with its ``merge_key`` (lower-cased, possibly empty).

    Only a digest and the key of each row are shuffled, and equal rows are
    counted before that.
    """
    values = F.col("row_values")
    held = lambda side, name: side.groupBy(*TABLE_ID).agg(F.array_distinct(F.flatten(F.collect_set(names_of(values)))).alias(name), F.count("*").alias(f"{name}_count"))
    source, replica = (side.select(*TABLE_ID, lowered(values).alias("row_values")) for side in (source, replica))
    shared = held(source, "s").join(held(replica, "r"), TABLE_ID, "full").select(
        *TABLE_ID, F.array_sort(F.array_intersect("s", F.coalesce("r", "s"))).alias("shared"), F.greatest("s_count", "r_count").alias("row_count")
    )
    tables = plan.select(*TABLE_ID, "merge_key").join(shared, TABLE_ID, "left")

    def side(rows: DataFrame, is_source: bool) -> DataFrame:
        key = values_of(values, F.col("merge_key"))
        whole = (F.size("merge_key") > 0) & F.forall(key, lambda k: k.isNotNull())
        digest = F.sha2(F.to_json(reshaped(values, F.coalesce("shared", F.array().cast("array<string>"))), {"ignoreNullFields": "false"}), 256)
        counted = join_tables(rows, tables).select(*TABLE_ID, digest.alias("digest"), F.when(whole, F.to_json(key)).alias("key"))
        return counted.withColumns({"s": F.lit(int(is_source)), "r": F.lit(int(not is_source))})

    alike = side(source, True).union(side(replica, False)).groupBy(*TABLE_ID, "digest").agg(
        F.sum("s").alias("s"), F.sum("r").alias("r"), F.max(F.when(F.col("s") == 1, F.col("key"))).alias("source_key"), F.max(F.when(F.col("r") == 1, F.col("key"))).alias("replica_key")
    )
    more_source, more_replica = F.greatest(F.col("s") - F.col("r"), F.lit(0)), F.greatest(F.col("r") - F.col("s"), F.lit(0))
    key = F.when(F.col("s") > F.col("r"), F.col("source_key")).when(F.col("r") > F.col("s"), F.col("replica_key"))
    per_key = alike.select(*TABLE_ID, "s", "r", more_source.alias("only_source"), more_replica.alias("only_replica"), key.alias("key"))
    # Rows without a key, and those that match, have the NULL key; they are counted map-side.
    per_key = per_key.groupBy(*TABLE_ID, "key").agg(*[F.sum(c).alias(c) for c in ("s", "r", "only_source", "only_replica")])
    both = F.col("key").isNotNull() & (F.col("only_source") > 0) & (F.col("only_replica") > 0)
    found = per_key.groupBy(*TABLE_ID).agg(
        F.sum("s").alias("source_count"), F.sum("r").alias("replica_count"), F.sum("only_source").alias("only_source"), F.sum("only_replica").alias("only_replica"), F.count_if(both).alias("changed")
    )
    counts = ["source_count", "replica_count", "only_source", "only_replica", "changed"]
    return plan.select(*TABLE_ID).join(found, TABLE_ID, "left").select(*TABLE_ID, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def profile_columns(rows: DataFrame) -> DataFrame:
    """Describe every column of every table by its values.

    Values compare exactly as text. ``top_value`` is the most frequent one, the
    first in code-point order if several are. ``min_value`` and ``max_value``
    follow code-point order, or the size of the numbers if all values are
    plain decimal numbers; of equal numbers the first text is shown. A column
    that a row lacks counts as NULL there.

    Equal values are counted before anything else, so a column that holds one
    value millions of times costs one row.
    """
    column = [*TABLE_ID, "column_name"]
    sizes = rows.groupBy(*TABLE_ID).agg(F.count("*").alias("row_count"))
    counted = rows.select(*TABLE_ID, F.inline("row_values")).groupBy(*column, "value").agg(F.count("*").alias("n"))
    is_number, value = F.col("value").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col("value")
    counted = counted.withColumn("sort_key", F.when(is_number, _number_order(value)))
    filled = F.when(value.isNotNull(), F.struct(-F.col("n"), value))
    by_number = F.when(is_number, F.struct("sort_key", value))
    found = counted.groupBy(*column).agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_count"),
        F.min(filled).alias("top"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.coalesce(F.every(F.when(value.isNotNull(), is_number)), F.lit(False)).alias("numbers"),
        F.min(by_number).alias("least_number"),
        F.min_by("value", F.when(is_number, F.struct(_reversed(F.col("sort_key")), value))).alias("most_number"),
    )
    return found.join(sizes, TABLE_ID).select(
        *column,
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "distinct_count",
        F.col("top")["value"].alias("top_value"),
        F.coalesce(-F.col("top")["col1"], F.lit(0)).alias("top_count"),
        F.when(F.col("numbers"), F.col("least_number")["value"]).otherwise(F.col("least")).alias("min_value"),
        F.when(F.col("numbers"), F.col("most_number")).otherwise(F.col("most")).alias("max_value"),
    )


_DIGITS, _OPPOSITE = "0123456789", "9876543210"


def _number_order(text: Column) -> Column:
    """A struct that orders decimal numbers of any length by size: sign, digits before the point, all digits."""
    whole = F.regexp_extract(text, r"\A-?0*([0-9]*)", 1)
    rest = F.regexp_extract(text, r"\.([0-9]*?)0*\z", 1)
    zero = (whole == "") & (rest == "")
    negative = text.startswith("-") & ~zero
    places = F.when(negative, -F.length(whole)).otherwise(F.length(whole))
    # Digits of a negative number are turned round, and a character above all digits ends it.
    digits = F.when(negative, F.concat(F.translate(F.concat(whole, rest), _DIGITS, _OPPOSITE), F.lit("~"))).otherwise(F.concat(whole, rest))
    return F.struct(F.when(negative, -1).otherwise(1).alias("sign"), places.alias("places"), digits.alias("digits"))


def _reversed(order: Column) -> Column:
    """The opposite of :func:`_number_order`."""
    turned = F.translate(order["digits"], _DIGITS + "~", _OPPOSITE)
    ended = F.when(order["sign"] > 0, F.concat(turned, F.lit("~"))).otherwise(turned)
    return F.struct((-order["sign"]).alias("sign"), (-order["places"]).alias("places"), ended.alias("digits"))
