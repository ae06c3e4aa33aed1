"""Name handling: replica target names and lower-cased identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not a Unicode letter or digit becomes "_" in a
# target-name part. Accented letters stay; nothing is normalised.
NON_ALNUM = r"[^\p{L}\p{N}]"


def sanitize_part(part: Column) -> Column:
    """Lower-case one name part and replace non-alphanumerics by ``_``."""
    return F.regexp_replace(F.lower(part), NON_ALNUM, "_")


def target_table_name(alias: Column, schema: Column, table: Column) -> Column:
    """``<alias>_<schema>_<table>``, each part sanitised."""
    return F.concat_ws("_", sanitize_part(alias), sanitize_part(schema), sanitize_part(table))


def qualified_name(alias: Column, schema: Column, table: Column) -> Column:
    """``alias.schema.table`` with stored case, for messages and reports."""
    return F.concat_ws(".", alias, schema, table)
