"""Catalog operators: from source catalogs to a plan of what to replicate.

Inputs are catalog tables that cover every source at once, each row carrying
``source_alias`` (lower case) in front of the ``information_schema`` columns:

* ``tables``       -- table_schema, table_name, table_type
* ``columns``      -- ..., column_name, ordinal_position, data_type, is_nullable
* ``constraints``  -- ..., constraint_name, constraint_type
* ``key_columns``  -- ..., constraint_name, column_name, ordinal_position

and the source configuration (``source_alias`` as configured, ``schemas``,
``active``). Every operator is a set-based job: joins on the table identity
and per-table aggregations, so the catalog of thousands of sources is planned
in one pass rather than with a query per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.functions.names import qualified_name, target_table_name

TABLE_ID = ["source_alias", "table_schema", "table_name"]

# Default cursor candidates, tried in this order (case-insensitive).
DEFAULT_CURSOR_CANDIDATES = ("updated_at", "modified_at", "fecha_modificacion", "created_at", "id")

_COLUMN_STRUCT = T.StructType(
    [
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def _empty(element: T.DataType) -> Column:
    """A typed empty array literal."""
    return F.array().cast(T.ArrayType(element))


def active_schemas(config: DataFrame) -> DataFrame:
    """(source_alias, table_schema) for every configured schema of an active source.

    The alias is lower-cased; schema names stay case-sensitive.
    """
    return (
        config.where(F.col("active"))
        .select(
            F.lower("source_alias").alias("source_alias"),
            F.explode("schemas").alias("table_schema"),
        )
        .dropDuplicates()
    )


def _exclusion_test(exclusions: Sequence[str]) -> Column:
    """True for tables named by an exclusion entry.

    ``schema.table`` excludes that table in every source; ``alias.schema.table``
    only in that source. Both compare ignoring case.
    """
    two_part = sorted({e.lower() for e in exclusions if e.count(".") == 1})
    three_part = sorted({e.lower() for e in exclusions if e.count(".") >= 2})
    test = F.lit(False)
    if two_part:
        test = test | F.lower(F.concat_ws(".", "table_schema", "table_name")).isin(two_part)
    if three_part:
        test = test | F.lower(F.concat_ws(".", "source_alias", "table_schema", "table_name")).isin(
            three_part
        )
    return test


def configured_tables(config: DataFrame, tables: DataFrame, exclusions: Sequence[str] = ()) -> DataFrame:
    """Catalog rows inside configured schemas of active sources, one per table.

    Adds ``excluded`` (named by an exclusion entry). Repeated catalog rows of
    one table collapse to one.
    """
    return (
        tables.select(*TABLE_ID, "table_type")
        .dropDuplicates(TABLE_ID)
        .join(active_schemas(config), ["source_alias", "table_schema"], "left_semi")
        .withColumn("excluded", _exclusion_test(exclusions))
    )


def discover_tables(
    config: DataFrame,
    tables: DataFrame,
    exclusions: Sequence[str] = (),
    source: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Base tables to replicate: configured schemas of active sources minus exclusions.

    ``source`` narrows to one alias (compared lower-cased), ``schema`` to one
    schema (case-sensitive). Views and foreign tables never appear.
    """
    found = configured_tables(config, tables, exclusions).where(
        (F.col("table_type") == "BASE TABLE") & ~F.col("excluded")
    )
    if source is not None:
        found = found.where(F.col("source_alias") == source.lower())
    if schema is not None:
        found = found.where(F.col("table_schema") == schema)
    return found.select(*TABLE_ID)


def column_profile(
    discovered: DataFrame,
    columns: DataFrame,
    candidates: Sequence[str] = DEFAULT_CURSOR_CANDIDATES,
) -> DataFrame:
    """Per discovered table: ordered columns, NOT NULL names and the cursor.

    One aggregation over the table's columns yields ``columns`` (ordered by
    ordinal position), ``not_null`` (names in ordinal order) and
    ``incremental_column``: the stored name of a column whose lower-cased name
    is the first candidate any column matches; among several such columns,
    the one with the highest ordinal position. Tables without columns get
    empty arrays and no cursor.
    """
    ranks = F.array(*[F.lit(c.lower()) for c in candidates])
    # Repeated catalog rows are copies: the set aggregate below absorbs them,
    # so no separate de-duplication shuffle is needed.
    cols = (
        columns.select(*TABLE_ID, "column_name", "ordinal_position", "data_type", "is_nullable")
        .join(discovered, TABLE_ID, "left_semi")
        .withColumn("candidate_rank", F.array_position(ranks, F.lower("column_name")))
    )
    entry = F.struct(
        F.col("ordinal_position"),
        F.col("column_name"),
        F.col("data_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )
    cursor_order = F.struct(F.col("candidate_rank"), -F.col("ordinal_position"))
    profile = cols.groupBy(*TABLE_ID).agg(
        F.array_sort(F.collect_set(entry)).alias("columns"),
        F.min_by(
            F.when(F.col("candidate_rank") > 0, F.col("column_name")),
            F.when(F.col("candidate_rank") > 0, cursor_order),
        ).alias("incremental_column"),
    )
    return discovered.join(profile, TABLE_ID, "left").select(
        *TABLE_ID,
        F.coalesce("columns", _empty(_COLUMN_STRUCT)).alias("columns"),
        F.transform(
            F.filter(F.coalesce("columns", _empty(_COLUMN_STRUCT)), lambda c: ~c["nullable"]),
            lambda c: c["column_name"],
        ).alias("not_null"),
        F.col("incremental_column"),
    )


def describe_columns(discovered: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns of each discovered table in ordinal order, and its NOT NULL names."""
    return column_profile(discovered, columns).select(*TABLE_ID, "columns", "not_null")


def pick_cursor(
    discovered: DataFrame,
    columns: DataFrame,
    candidates: Sequence[str] = DEFAULT_CURSOR_CANDIDATES,
) -> DataFrame:
    """The cursor of each discovered table: first candidate it has, ignoring case and type."""
    return column_profile(discovered, columns, candidates).select(*TABLE_ID, "incremental_column")


def discover_keys(discovered: DataFrame, constraints: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Primary key and UNIQUE constraints of each discovered table, as ordered lists.

    Key columns follow the key's own ordinal positions; UNIQUE lists are
    ordered by constraint name. FOREIGN KEY and CHECK constraints are ignored,
    and a constraint without key-column rows contributes nothing.
    """
    cons_id = TABLE_ID + ["constraint_name"]
    keys = (
        constraints.where(F.col("constraint_type").isin("PRIMARY KEY", "UNIQUE"))
        .select(*cons_id, "constraint_type")
        .dropDuplicates(cons_id)
        .join(discovered, TABLE_ID, "left_semi")
    )
    parts = key_columns.select(*cons_id, "column_name", "ordinal_position").join(keys, cons_id, "inner")
    per_constraint = parts.groupBy(*cons_id, "constraint_type").agg(
        F.transform(
            F.array_sort(F.collect_set(F.struct("ordinal_position", "column_name"))),
            lambda p: p["column_name"],
        ).alias("key_cols")
    )
    per_table = per_constraint.groupBy(*TABLE_ID).agg(
        F.max(F.when(F.col("constraint_type") == "PRIMARY KEY", F.col("key_cols"))).alias("primary_key"),
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col("constraint_type") == "UNIQUE",
                        F.struct(F.col("constraint_name"), F.col("key_cols")),
                    )
                )
            ),
            lambda u: u["key_cols"],
        ).alias("unique_keys"),
    )
    return discovered.join(per_table, TABLE_ID, "left").select(
        *TABLE_ID,
        F.coalesce("primary_key", _empty(T.StringType())).alias("primary_key"),
        F.coalesce("unique_keys", _empty(T.ArrayType(T.StringType()))).alias("unique_keys"),
    )


def _lowered(names: Column) -> Column:
    return F.transform(names, lambda c: F.lower(c))


def _safe_unique_keys(unique_keys: Column, not_null: Column) -> Column:
    """UNIQUE keys whose every column, lower-cased, is a NOT NULL column."""
    not_null_lower = _lowered(not_null)
    return F.filter(
        unique_keys,
        lambda k: (F.size(k) > 0) & F.forall(k, lambda c: F.array_contains(not_null_lower, F.lower(c))),
    )


def effective_key(primary_key: Column, unique_keys: Column, not_null: Column) -> Column:
    """The merge key: primary key, else the shortest safe UNIQUE key, else empty.

    Ties between safe keys of equal length go to the smaller original-case
    column list, compared element by element. Names are returned lower-cased.
    """
    ranked = F.array_sort(
        F.transform(_safe_unique_keys(unique_keys, not_null), lambda k: F.struct(F.size(k).alias("n"), k.alias("cols")))
    )
    best_unique = F.when(F.size(ranked) > 0, ranked[0]["cols"]).otherwise(_empty(T.StringType()))
    return _lowered(F.when(F.size(primary_key) > 0, primary_key).otherwise(best_unique))


def table_profile(
    discovered: DataFrame,
    columns: DataFrame,
    constraints: DataFrame,
    key_columns: DataFrame,
    candidates: Sequence[str] = DEFAULT_CURSOR_CANDIDATES,
) -> DataFrame:
    """Everything the planner knows per discovered table, in one row."""
    profile = column_profile(discovered, columns, candidates)
    keys = discover_keys(discovered, constraints, key_columns)
    return profile.join(keys, TABLE_ID, "inner").withColumn(
        "merge_key", effective_key(F.col("primary_key"), F.col("unique_keys"), F.col("not_null"))
    )


def pick_key(discovered: DataFrame, columns: DataFrame, constraints: DataFrame, key_columns: DataFrame) -> DataFrame:
    """The merge key of each discovered table (lower-cased, key order; may be empty)."""
    return table_profile(discovered, columns, constraints, key_columns).select(*TABLE_ID, "merge_key")


def plan_modes(profile: DataFrame, fallback: bool = True) -> DataFrame:
    """Add ``mode``, the kept ``incremental_column`` and ``target_table``.

    Incremental needs a cursor and a non-empty key; a cursor without a key is
    cleared. A table without a cursor is refreshed in full, or planned as
    ``error`` when the fallback is off.
    """
    has_cursor = F.col("incremental_column").isNotNull()
    has_key = F.size("merge_key") > 0
    mode = (
        F.when(has_cursor & has_key, F.lit("incremental"))
        .when(has_cursor | F.lit(fallback), F.lit("full_refresh"))
        .otherwise(F.lit("error"))
    )
    return profile.withColumns(
        {
            "target_table": target_table_name(F.col("source_alias"), F.col("table_schema"), F.col("table_name")),
            "mode": mode,
            "picked_cursor": F.col("incremental_column"),
            "incremental_column": F.when(mode == "incremental", F.col("incremental_column")),
        }
    )


def sync_manifest(
    discovered: DataFrame,
    columns: DataFrame,
    constraints: DataFrame,
    key_columns: DataFrame,
    candidates: Sequence[str] = DEFAULT_CURSOR_CANDIDATES,
    fallback: bool = True,
) -> DataFrame:
    """Plan of the run: mode, cursor, merge key and target name per discovered table."""
    planned = plan_modes(table_profile(discovered, columns, constraints, key_columns, candidates), fallback)
    return planned.select(*TABLE_ID, "target_table", "mode", "incremental_column", "merge_key")


def target_name_collisions(discovered: DataFrame) -> DataFrame:
    """Target names shared by two or more discovered tables, with their qualified names."""
    named = discovered.select(
        target_table_name(F.col("source_alias"), F.col("table_schema"), F.col("table_name")).alias("target_table"),
        qualified_name(F.col("source_alias"), F.col("table_schema"), F.col("table_name")).alias("qualified"),
    )
    return (
        named.groupBy("target_table")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("qualified")).alias("tables"))
        .where(F.col("n") >= 2)
        .select("target_table", "tables", "n")
    )


def column_case_collisions(discovered: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns of one table whose names collide once lower-cased."""
    cols = (
        columns.select(*TABLE_ID, "column_name")
        .dropDuplicates()
        .join(discovered, TABLE_ID, "left_semi")
        .withColumn("column_key", F.lower("column_name"))
    )
    return (
        cols.groupBy(*TABLE_ID, "column_key")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("column_name")).alias("names"))
        .where(F.col("n") >= 2)
        .select(*TABLE_ID, "column_key", "names")
    )


def full_refresh_reasons(planned: DataFrame) -> DataFrame:
    """Why each table planned for full refresh is not incremental.

    ``planned`` is the output of :func:`plan_modes` over :func:`table_profile`.
    """
    not_null_lower = _lowered(F.col("not_null"))
    unsafe = F.exists(
        F.col("unique_keys"),
        lambda k: F.exists(k, lambda c: ~F.array_contains(not_null_lower, F.lower(c))),
    )
    return planned.where(F.col("mode") == "full_refresh").select(
        *TABLE_ID,
        F.when(F.col("picked_cursor").isNull(), "no_cursor").otherwise("no_safe_key").alias("reason"),
        F.col("picked_cursor").alias("dropped_cursor"),
        unsafe.alias("unsafe_unique"),
    )


def catalog_summary(config: DataFrame, tables: DataFrame, planned: DataFrame, exclusions: Sequence[str] = ()) -> DataFrame:
    """Per active source: views, exclusions, discovered tables and planned modes.

    ``planned`` is the output of :func:`plan_modes`. Sources with nothing to
    sync still appear, with zeros.
    """
    sources = config.where(F.col("active")).select(F.lower("source_alias").alias("source_alias")).dropDuplicates()
    in_scope = configured_tables(config, tables, exclusions).groupBy("source_alias").agg(
        F.count_if(F.col("table_type") == "VIEW").alias("views"),
        F.count_if((F.col("table_type") == "BASE TABLE") & F.col("excluded")).alias("excluded"),
    )
    plans = planned.groupBy("source_alias").agg(
        F.count("*").alias("tables"),
        F.count_if(F.col("mode") == "incremental").alias("incremental"),
        F.count_if(F.col("mode") == "full_refresh").alias("full_refresh"),
        F.count_if(F.col("picked_cursor").isNull()).alias("no_cursor"),
        F.count_if(F.size("merge_key") == 0).alias("no_key"),
    )
    counts = ["tables", "views", "excluded", "incremental", "full_refresh", "no_cursor", "no_key"]
    joined = sources.join(in_scope, "source_alias", "left").join(plans, "source_alias", "left")
    return joined.select(
        "source_alias", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def catalog_changes(earlier: tuple[DataFrame, DataFrame], later: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Tables and columns found in only one of two catalog snapshots.

    Each snapshot is a pair of discovered tables and catalog columns. A table in
    one snapshot only is one row with a NULL ``column_name``; its columns are not
    listed. Columns of tables in both are matched by lower-cased name, as
    replicas hold them, so only their presence counts.
    """

    def compare(old: DataFrame, new: DataFrame, ids: list[str]) -> DataFrame:
        sides = old.select(*ids, F.lit(1).alias("old"), F.lit(0).alias("new")).union(new.select(*ids, F.lit(0), F.lit(1)))
        found = sides.groupBy(*ids).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        return found.withColumn("change", F.when(F.col("new") == 0, "disappeared").when(F.col("old") == 0, "appeared"))

    tables = compare(earlier[0], later[0], TABLE_ID)
    kept = tables.where("change is null").select(*TABLE_ID)
    named = lambda columns: columns.join(kept, TABLE_ID, "left_semi").select(*TABLE_ID, F.lower("column_name").alias("column_name"))
    columns = compare(named(earlier[1]), named(later[1]), [*TABLE_ID, "column_name"])
    listed = [*TABLE_ID, "column_name", "change"]
    return tables.withColumn("column_name", F.lit(None).cast("string")).select(*listed).union(columns.select(*listed)).where("change is not null")


def orphaned_replicas(state: DataFrame, config: DataFrame, tables: DataFrame, discovered: DataFrame) -> DataFrame:
    """Stored replicas whose source table is no longer discovered, and why.

    ``state`` is the folded run log. ``reason`` names the first thing that is
    missing: the active ``source``, its configured ``schema``, the base
    ``table``, or else that the table is ``excluded``.
    """
    ids = {"source_schema": "table_schema", "source_table": "table_name"}
    replicas = state.where("location is not null").select("source_alias", *[F.col(a).alias(b) for a, b in ids.items()], "target_table", "location")
    orphans = replicas.join(discovered, TABLE_ID, "left_anti")
    there = lambda df, name: df.distinct().withColumn(name, F.lit(True))
    sources = there(config.where("active").select(F.lower("source_alias").alias("source_alias")), "has_source")
    base = there(tables.where(F.col("table_type") == "BASE TABLE").select(*TABLE_ID), "has_table")
    found = orphans.join(sources, "source_alias", "left").join(there(active_schemas(config), "has_schema"), ["source_alias", "table_schema"], "left").join(base, TABLE_ID, "left")
    reason = F.when(F.col("has_source").isNull(), "source").when(F.col("has_schema").isNull(), "schema").when(F.col("has_table").isNull(), "table").otherwise("excluded")
    return found.select("source_alias", *[F.col(b).alias(a) for a, b in ids.items()], "target_table", "location", reason.alias("reason"))
