"""Small helpers for text work inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space inside a character class.
BLANK = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``.

    Spark may copy the expression behind a column into every place that uses
    it, also into functions over arrays, where it would run once per element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")
