"""Catalog reports over a stored catalog snapshot.

Each function takes the session and the folder holding ``source_config`` and
the four ``src_*`` catalog tables, and returns one planning report: what will
be replicated, how, under which name, and what stands in the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidesync.operators import catalog as cat
from tidesync.session import ensure_utc
from tidesync.sources.tables import read_catalog, read_table

# Tables this deployment never replicates: ``schema.table`` in every source,
# ``alias.schema.table`` in one source only; matched ignoring case.
DEFAULT_EXCLUSIONS = ("public.audit_log", "crm.public.sessions", "FINANCE.Budget_Lines")


def _discovered(spark: SparkSession, folder: str):
    ensure_utc(spark)
    c = read_catalog(spark, folder)
    return c, cat.discover_tables(c.config, c.tables, DEFAULT_EXCLUSIONS)


def _planned(spark: SparkSession, folder: str):
    c, found = _discovered(spark, folder)
    profile = cat.table_profile(found, c.columns, c.constraints, c.key_columns)
    return c, cat.plan_modes(profile)


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Base tables of active sources' configured schemas, minus exclusions."""
    return _discovered(spark, folder)[1]


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered columns and NOT NULL names of each discovered table."""
    c, found = _discovered(spark, folder)
    return cat.describe_columns(found, c.columns)


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary key and UNIQUE keys of each discovered table."""
    c, found = _discovered(spark, folder)
    return cat.discover_keys(found, c.constraints, c.key_columns)


def pick_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Cursor column of each discovered table."""
    c, found = _discovered(spark, folder)
    return cat.pick_cursor(found, c.columns)


def pick_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge key of each discovered table."""
    c, found = _discovered(spark, folder)
    return cat.pick_key(found, c.columns, c.constraints, c.key_columns)


def sync_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Load mode, cursor, merge key and target name of each discovered table."""
    c, found = _discovered(spark, folder)
    return cat.sync_manifest(found, c.columns, c.constraints, c.key_columns)


def target_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Target names that two or more discovered tables would share."""
    return cat.target_name_collisions(_discovered(spark, folder)[1])


def column_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of one table that collide once lower-cased."""
    c, found = _discovered(spark, folder)
    return cat.column_case_collisions(found, c.columns)


def full_refresh_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each full-refresh table cannot load incrementally."""
    return cat.full_refresh_reasons(_planned(spark, folder)[1])


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per active source: discovered tables, views, exclusions and planned modes."""
    c, planned = _planned(spark, folder)
    return cat.catalog_summary(c.config, c.tables, planned, DEFAULT_EXCLUSIONS)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and columns that appeared or disappeared since the catalog was read last."""
    c, found = _discovered(spark, folder)
    later = read_table(spark, folder, "src_tables_later")
    found_later = cat.discover_tables(c.config, later, DEFAULT_EXCLUSIONS)
    return cat.catalog_changes((found, c.columns), (found_later, read_table(spark, folder, "src_columns_later")))
