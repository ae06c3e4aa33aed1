"""Value expressions: replica type conformance, comparisons and error texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a replica column keeps as they are. Everything else is stored as text:
# arrays, maps and structs as JSON, the rest through a plain cast.
KEPT_TYPES = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BinaryType,
    T.StringType,
)
COMPLEX_TYPES = (T.ArrayType, T.MapType, T.StructType)


def replica_type(data_type: T.DataType) -> T.DataType:
    """The type a replica stores for a source column of ``data_type``."""
    if isinstance(data_type, (T.ByteType, T.ShortType)):
        return T.IntegerType()
    if isinstance(data_type, KEPT_TYPES):
        return data_type
    return T.StringType()


def conform_value(value: Column, data_type: T.DataType) -> Column:
    """Bring one value to its replica type.

    Complex values become compact JSON text (elements in order, no spaces,
    non-ASCII characters kept); small integers widen to int; other kept types
    are unchanged; anything else is cast to text.
    """
    if isinstance(data_type, COMPLEX_TYPES):
        return F.to_json(value)
    target = replica_type(data_type)
    if target == data_type:
        return value
    return value.cast(target)


def json_text(value: Column) -> Column:
    """Compact JSON text of an array, map or struct; NULL stays NULL."""
    return F.to_json(value)


def differs(left: Column, right: Column) -> Column:
    """NULL-safe inequality: NULL equals NULL, NULL differs from any value."""
    return ~left.eqNullSafe(right)


def all_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """NULL-safe equality of every pair."""
    result = F.lit(True)
    for left, right in pairs:
        result = result & left.eqNullSafe(right)
    return result


def error_signature(message: Column) -> Column:
    """Group key of an error text.

    The first line (text before the first line break), every maximal run of
    ASCII digits replaced by ``#``, stripped of surrounding white space; the
    empty string for a missing message.
    """
    first_line = F.regexp_extract(F.coalesce(message, F.lit("")), r"^([^\r\n]*)", 1)
    return F.regexp_replace(F.regexp_replace(first_line, r"[0-9]+", "#"), r"^\s+|\s+$", "")


def truncate_error(message: Column, limit: int = 2000) -> Column:
    """The first ``limit`` characters of an error text."""
    return F.substring(message, 1, limit)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
