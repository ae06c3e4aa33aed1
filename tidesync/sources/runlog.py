"""The append-only run log: one row per table attempt, never rewritten.

All sync state (watermarks, current replica versions, last outcomes) is
derived from this log (see :mod:`tidesync.operators.history`), so appending
one row is the single step that publishes a run's watermark and replica
version together. The log is a folder of Parquet files; earlier history may
live in other folders, which are read alongside it but never written.
"""

from __future__ import annotations

import datetime as dt
import secrets
import threading
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.sources.tables import path_exists

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_alias", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("incremental_column", T.StringType()),
        T.StructField("last_value", T.StringType()),
        T.StructField("last_value_column", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_deleted", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

# Error texts are kept to this many characters.
ERROR_LIMIT = 2000
# Low bits of a run number that tell writers apart; the bits above hold microseconds.
WRITER_BITS = 12


class RunLog:
    """Run log stored at ``path``, plus read-only earlier ``history`` folders."""

    def __init__(self, spark: SparkSession, path: str, history: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = list(history)
        self._lock = threading.Lock()
        self._next: int | None = None
        self._writer = secrets.randbits(WRITER_BITS)

    def _read_one(self, path: str) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(path)

    def read(self) -> DataFrame:
        """Every logged row, history first. Rows appended twice stay twice."""
        parts = [p for p in (self._read_one(x) for x in [*self.history, self.path]) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def next_seq(self) -> int:
        """One above the highest ``seq`` logged so far."""
        top = self.read().agg(F.max("seq")).first()[0]
        return 0 if top is None else int(top) + 1

    def append(self, rows: Sequence[dict]) -> list[dict]:
        """Append rows (dicts keyed by column), giving each a new ``seq``.

        Missing columns are NULL; errors are cut to ``ERROR_LIMIT`` characters.
        Returns the rows as written. Appends from threads of one process are
        serialised so that each row gets its own ``seq``.
        """
        with self._lock:
            return self._append(rows)

    def append_frame(self, rows: DataFrame) -> DataFrame:
        """Append the rows of a DataFrame, one per table of a run, and return them as written.

        For runs over very many tables: the rows never pass through the driver.
        """
        order = Window.orderBy("source_alias", "source_schema", "source_table")
        numbered = rows.withColumn("number", F.row_number().over(order) - 1).persist()
        try:
            with self._lock:
                first, n = self._numbers(numbered.count())
                seq = F.shiftleft(F.col("number") + F.lit(first), WRITER_BITS).bitwiseOR(F.lit(self._writer))
                columns = {f.name: F.col(f.name) if f.name in rows.columns else F.lit(None) for f in RUN_LOG_SCHEMA.fields}
                columns |= {"seq": seq, "error_message": F.substring("error_message", 1, ERROR_LIMIT)}
                out = numbered.select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA.fields])
                out.coalesce(1).write.mode("append").parquet(self.path)
        finally:
            numbered.unpersist()
        of_run = F.shiftright("seq", WRITER_BITS).between(first, first + n - 1) & (F.col("seq").bitwiseAND((1 << WRITER_BITS) - 1) == self._writer)
        return self.read().where(of_run)

    def _numbers(self, n: int) -> tuple[int, int]:
        """The first of ``n`` new run numbers, and ``n``.

        The time gives numbers that rise across processes, and the writer's own
        low bits keep them apart when two processes log in the same microsecond.
        """
        if self._next is None:
            self._next = (self.next_seq() >> WRITER_BITS) + 1
        first = max(self._next, time.time_ns() // 1000)
        self._next = first + n
        return first, n

    def _append(self, rows: Sequence[dict]) -> list[dict]:
        first, _ = self._numbers(len(rows))
        written = []
        for i, row in enumerate(rows):
            full = {f.name: row.get(f.name) for f in RUN_LOG_SCHEMA.fields}
            full["seq"] = (first + i) << WRITER_BITS | self._writer
            if full["error_message"] is not None:
                full["error_message"] = str(full["error_message"])[:ERROR_LIMIT]
            written.append(full)
        if written:
            df = self.spark.createDataFrame([tuple(r[f.name] for f in RUN_LOG_SCHEMA.fields) for r in written], RUN_LOG_SCHEMA)
            df.coalesce(1).write.mode("append").parquet(self.path)
        return written

    def rows(self, seqs: Sequence[int]) -> DataFrame:
        """The logged rows with the given ``seq`` values."""
        return self.read().where(F.col("seq").isin(list(seqs)))


def utc_now() -> dt.datetime:
    """Current time as an aware UTC datetime."""
    return dt.datetime.now(dt.timezone.utc)
