"""Watermarks as text, in and out, always compared in the cursor's own type.

A watermark is stored as text in the run log. Timestamps are written
``YYYY-MM-DD HH:MM:SS`` in UTC, with ``.ffffff`` only when the microseconds are
not zero; integers as plain digits; dates as ``YYYY-MM-DD``; text as itself.
Reading one back yields a typed literal, so the filter ``cursor > watermark``
compares typed values and stays pushable into the source scan.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def cursor_text(value: Column, data_type: T.DataType) -> Column:
    """Render a cursor value as watermark text (session time zone is UTC)."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        full = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(full, r"\.000000$", "")
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def parse_timestamp_text(text: str) -> dt.datetime:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` read as a UTC instant."""
    parsed = dt.datetime.fromisoformat(text.strip())
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed


def watermark_literal(text: str, data_type: T.DataType) -> Column:
    """A literal of the cursor's type holding the watermark ``text``.

    The value is parsed on the driver, never pasted into SQL, so quotes in a
    text cursor are harmless and numbers compare as numbers (``9 < 10``).
    """
    if isinstance(data_type, T.TimestampType):
        return F.lit(parse_timestamp_text(text))
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(parse_timestamp_text(text).replace(tzinfo=None)).cast(T.TimestampNTZType())
    if isinstance(data_type, T.DateType):
        return F.lit(dt.date.fromisoformat(text.strip()))
    if isinstance(data_type, _INTEGRAL):
        return F.lit(int(text.strip())).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return F.lit(decimal.Decimal(text.strip())).cast(data_type)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.lit(float(text)).cast(data_type)
    return F.lit(text).cast(data_type)


TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def watermark_number(text: Column) -> Column:
    """The integer value of an all-digit watermark text, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast(T.DecimalType(38, 0)))


def watermark_time(text: Column) -> Column:
    """The UTC instant of a ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text, else NULL."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampType()))


def watermark_less(left: Column, right: Column) -> Column:
    """``left < right`` for two watermark texts compared in their own type.

    Two all-digit texts compare as integers; otherwise both are read as
    timestamps, and a text that is not one gives NULL (no decision).
    """
    left_n, right_n = watermark_number(left), watermark_number(right)
    return F.when(
        left_n.isNotNull() & right_n.isNotNull(), left_n < right_n
    ).otherwise(watermark_time(left) < watermark_time(right))


# Cursors of sources known only by their catalog hold text; the catalog's type
# name says how to compare them.
INTEGER_TYPES = ("smallint", "integer", "bigint")


def cursor_kind(data_type: Column) -> Column:
    """How values of a database type compare: ``time``, ``integer`` or ``text``."""
    return F.when(data_type.startswith("timestamp"), "time").when(data_type.isin(*INTEGER_TYPES), "integer").otherwise("text")


def cursor_number(text: Column, kind: Column) -> Column:
    """A number that orders the values of a time or integer cursor; NULL for text cursors."""
    micros = F.unix_micros(text.try_cast(T.TimestampType())).cast(T.DecimalType(38, 0))
    return F.when(kind == "time", micros).when(kind == "integer", text.try_cast(T.DecimalType(38, 0)))


def number_text(number: Column, kind: Column) -> Column:
    """The watermark text of a value that :func:`cursor_number` has turned into a number."""
    time = cursor_text(F.timestamp_micros(number.cast("long")), T.TimestampType())
    return F.when(kind == "time", time).when(kind == "integer", number.cast("string"))
