"""Session settings and the shared folder that jobs write into.

All timestamps handled by the library are UTC instants, and watermark text is
written and read in UTC, so jobs pin ``spark.sql.session.timeZone`` to UTC.

Jobs that write replica versions, stages or checkpoints take their folders as
arguments. When a caller does not name one, a fresh folder is taken under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only a local
master with no such setting gets a temporary folder of its own; on a cluster
the setting is required, because executors on other machines must see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Make the session read and print timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset and the
    master is local (tests, a laptop), a temporary folder is registered as the
    session's checkpoint folder. On a cluster an unset value is an error.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor "
            "can reach (for example on HDFS or object storage)"
        )
    root = tempfile.mkdtemp(prefix="tidesync-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidesync/{purpose}-{uuid.uuid4().hex}"
