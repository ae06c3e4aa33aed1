"""Reports over the landed invoice change feed (``invoice_changes``).

Each function takes the session and the folder holding the tables. The feed
is keyed by ``id`` with cursor ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import changes as ch
from tidesync.operators import transform as tr
from tidesync.operators.merge import check_unique_key as _check_unique_key
from tidesync.session import ensure_utc
from tidesync.sources.tables import read_table

FEED = "invoice_changes"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, FEED)


def compact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid version of each invoice."""
    return ch.newest_per_key(_feed(spark, folder))


def change_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows delivered more than once, identical in every column."""
    return ch.change_duplicates(_feed(spark, folder))


def redelivered_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change images that landed again in a later batch."""
    return ch.redelivered_changes(_feed(spark, folder))


def stale_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows that landed after a newer version of the same invoice."""
    return ch.stale_changes(_feed(spark, folder))


def hot_keys_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 invoices with the most change rows."""
    return ch.hot_keys_top(_feed(spark, folder), 20)


def heavy_hitter_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices holding at least one percent of the change feed."""
    return ch.heavy_hitters(_feed(spark, folder), 0.01)


def landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, valid rows, distinct invoices and landing span per batch."""
    return ch.landing_volume(_feed(spark, folder))


def change_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour, how long changes took from update to landing."""
    return ch.change_latency(_feed(spark, folder))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct invoices the feed touches."""
    return ch.approx_distinct_keys(_feed(spark, folder))


def approx_changed_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct invoices changed per landing day."""
    return ch.approx_changed_keys_per_day(_feed(spark, folder))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the feed held by several rows, or NULL: why a merge must be refused."""
    return _check_unique_key(_feed(spark, folder), ["id"])


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows the replica stream would quarantine, by landing day and reason."""
    from tidesync.streaming.replica_stream import fits_replica

    feed = _feed(spark, folder)
    replica = read_table(spark, folder, "invoices_replica")
    return ch.quarantine_reasons(feed, fits_replica(feed.drop("landed_at", "batch_id"), replica.schema))


def invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every invoice with the period in which it was valid."""
    columns = ["id", "number", "customer_id", "status", "total", "issued_on", "notes", "tags", "created_at", "currency", "updated_at"]
    changes = tr.conform_types(tr.normalize_columns(_feed(spark, folder)))
    replica = read_table(spark, folder, "invoices_replica").withColumns(
        {"total": F.col("total").cast(changes.schema["total"].dataType), "currency": F.lit(None).cast("string")}
    )
    return ch.version_periods(replica.select(*columns), changes)
