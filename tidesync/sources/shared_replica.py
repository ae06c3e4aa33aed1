"""A replica that several jobs keep current at the same time.

Its rows are divided into parts by a hash of the key, a folder for each. A job
that changes few keys reads and writes only their parts. Changes from a stream
are not merged at once: each batch adds a small folder of changed rows, and
readers take the newest version of each key. A sync, or :meth:`SharedReplica.fold`,
merges them into the parts now and then. So the cost of a batch follows the batch,
not the replica.

What belongs to the replica at a moment is a snapshot: a numbered file that lists
the parts and the changes. A job commits by creating the next number, which can
succeed only once. Whoever comes second looks at what the other has committed. If
it touched other parts or only added changes, both results are kept as they are;
otherwise the later job merges again. No commit drops rows of another.

Creating a file must be exclusive: true for HDFS, and for a local folder used by
one process. On object stores without such a rename, let one process write.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidesync.operators.changes import newest_per_key
from tidesync.operators.merge import deleted_rows, drop_keys, upsert_newer
from tidesync.operators.transform import merged_schema
from tidesync.sources.sinks import nullable
from tidesync.sources.tables import LANDED, remove_own_folder

_PART = "part_of_key"
_one_at_a_time = threading.Lock()


class Outdated(Exception):
    """Another job has changed the same parts since this one read them."""


@dataclass(frozen=True)
class Snapshot:
    """What a replica consists of: a folder per part (None if empty), and folders of changes."""

    number: int
    schema: str
    parts: tuple[str | None, ...]
    changes: tuple[str, ...] = ()
    #: The columns that changes bring; others keep the value of the replica.
    change_columns: tuple[str, ...] = ()
    #: The last batch of each stream, so that a repeated batch is known.
    batches: dict[str, int] = field(default_factory=dict)

    def with_changes_of(self, other: "Snapshot") -> "Snapshot":
        """This snapshot with only those of its changes that ``other`` has too."""
        return replace(self, changes=tuple(x for x in self.changes if x in other.changes))

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))

    def widened(self, batch: T.StructType) -> str:
        """This schema with the columns that only ``batch`` has."""
        return merged_schema(self.struct, batch).json()


class SharedReplica:
    """The replica at ``root``, with its merge key and cursor (lower-cased names)."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], cursor: str):
        self.spark, self.root, self.key, self.cursor = spark, root.rstrip("/"), list(key), cursor

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        at = jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), at

    def _names(self, path: str) -> list[str]:
        fs, at = self._fs(path)
        return [x.getPath().getName() for x in fs.listStatus(at)] if fs.exists(at) else []

    # -- reading ---------------------------------------------------------------

    def snapshot(self) -> Snapshot | None:
        """The newest snapshot, None before :meth:`create`."""
        names = [x for x in self._names(f"{self.root}/snapshots") if x.isdigit()]
        if not names:
            return None
        text = self.spark.read.text(f"{self.root}/snapshots/{max(names)}", wholetext=True).first()[0]
        found = json.loads(text)
        lists = {k: tuple(found[k]) for k in ("parts", "changes", "change_columns")}
        return Snapshot(int(max(names)), found["schema"], batches=found["batches"], **lists)

    def part(self, parts: int) -> Column:
        """The part that a row's key belongs to."""
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in self.key]), F.lit(parts)).cast("int")

    def _read(self, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def rows(self, snapshot: Snapshot, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of a snapshot with its changes merged in; of the given parts only, if any are named."""
        chosen = range(len(snapshot.parts)) if parts is None else parts
        base = self._read(snapshot.struct, (snapshot.parts[k] for k in chosen if snapshot.parts[k]))
        if not snapshot.changes:
            return base
        changes = self._read(snapshot.struct, snapshot.changes).select(*[F.col(f"`{c}`") for c in snapshot.change_columns])
        if parts is not None:
            changes = changes.where(self.part(len(snapshot.parts)).isin(list(chosen)))
        newest = newest_per_key(changes.withColumn("landed_at", F.col(LANDED)), self.key, self.cursor).drop("landed_at")
        return upsert_newer(base, newest, self.key, self.cursor, tie=LANDED)

    def read(self) -> DataFrame:
        """The replica as of now."""
        return self.rows(self.snapshot()).drop(LANDED)

    def changed_parts(self, snapshot: Snapshot) -> set[int]:
        """The parts that the changes of a snapshot belong to."""
        return self.parts_of(self._read(snapshot.struct, snapshot.changes), len(snapshot.parts)) if snapshot.changes else set()

    def parts_of(self, keys: DataFrame, parts: int) -> set[int]:
        """The parts that hold any of ``keys``: at most one number per part."""
        return {r[0] for r in keys.select(self.part(parts)).distinct().collect()}

    # -- writing ---------------------------------------------------------------

    def create(self, rows: DataFrame, parts: int = 64) -> Snapshot:
        """Store the first rows, divided into ``parts``."""
        rows = rows if LANDED in rows.columns else rows.withColumn(LANDED, F.lit(None).cast("timestamp"))
        written = self.write_parts(rows, parts)
        first = Snapshot(0, nullable(rows.schema).json(), tuple(written.get(k) for k in range(parts)))
        if not self._publish(first):
            raise Outdated("the replica exists already")
        return first

    def write_parts(self, rows: DataFrame, parts: int) -> dict[int, str]:
        """Write rows to new folders by part and return those that got any."""
        version = f"{self.root}/parts/{uuid.uuid4().hex}"
        rows.withColumn(_PART, self.part(parts)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(version)
        return {int(x.split("=")[1]): f"{version}/{x}" for x in self._names(version) if x.startswith(f"{_PART}=")}

    def _publish(self, snapshot: Snapshot) -> bool:
        """Create the snapshot's file; False if its number is taken."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        fs, draft = self._fs(f"{self.root}/drafts/{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps({k: v for k, v in asdict(snapshot).items() if k != "number"}).encode()))
        out.close()
        _, final = self._fs(f"{self.root}/snapshots/{snapshot.number:020d}")
        fs.mkdirs(final.getParent())
        plain = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        with _one_at_a_time:
            if fs.exists(final):
                return False
            try:
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(draft), fs.makeQualified(final), plain)
            except Exception:
                if fs.exists(final):  # another process was faster
                    return False
                raise
        return True

    def commit(self, change: Callable[[Snapshot], Snapshot]) -> Snapshot:
        """Publish ``change`` of the newest snapshot, as often as it takes until nobody came in between.

        ``change`` only rearranges folders. It raises :class:`Outdated` if the
        newest snapshot no longer fits the rows that were written.
        """
        while True:
            latest = self.snapshot()
            new = replace(change(latest), number=latest.number + 1)
            if self._publish(new):
                return new

    def replace_parts(self, base: Snapshot, touched: Iterable[int], rows: DataFrame) -> Snapshot:
        """Commit ``rows`` as the new content of the ``touched`` parts.

        They were made from ``base``, changes included; these changes must
        belong to touched parts and are part of the result from now on.
        """
        touched = set(touched)
        written = self.write_parts(rows, len(base.parts)) if touched else {}

        def change(latest: Snapshot) -> Snapshot:
            if any(latest.parts[k] != base.parts[k] for k in touched) or not set(base.changes) <= set(latest.changes):
                raise Outdated(f"parts changed since snapshot {base.number}")
            parts = tuple(written.get(k) if k in touched else x for k, x in enumerate(latest.parts))
            return replace(latest, schema=latest.widened(rows.schema), parts=parts, changes=tuple(x for x in latest.changes if x not in base.changes))

        return self.commit(change)

    def add_changes(self, changes: DataFrame, stream: str, batch: int) -> Snapshot:
        """Commit a batch of changed rows, at most one per key, with their landing time. A repeated batch adds nothing."""
        latest = self.snapshot()
        if latest.batches.get(stream, -1) >= batch:
            return latest
        folder = f"{self.root}/changes/{uuid.uuid4().hex}"
        changes.write.parquet(folder)

        def change(now: Snapshot) -> Snapshot:
            columns = tuple(dict.fromkeys([*now.change_columns, *changes.columns]))
            return replace(now, schema=now.widened(changes.schema), changes=(*now.changes, folder), change_columns=columns, batches={**now.batches, stream: batch})

        return self.commit(change)

    def drop_missing(self, there: DataFrame) -> Snapshot:
        """Remove the rows whose key is not in ``there``, a snapshot of all keys of the source."""
        while True:
            base = self.snapshot()
            stage = f"{self.root}/vanished/{uuid.uuid4().hex}"
            deleted_rows(self.rows(base).select(*self.key), there, self.key).write.parquet(stage)
            gone = self.spark.read.parquet(stage)
            touched = self.parts_of(gone, len(base.parts))
            try:
                if not touched:
                    return base
                touched |= self.changed_parts(base)
                return self.replace_parts(base, touched, drop_keys(self.rows(base, touched), gone, self.key))
            except Outdated:
                continue
            finally:
                remove_own_folder(self.spark, stage)

    def fold(self) -> Snapshot:
        """Merge all changes into the parts they belong to. Others may go on meanwhile."""
        while True:
            base = self.snapshot()
            if not base.changes:
                return base
            touched = self.changed_parts(base)
            try:
                return self.replace_parts(base, touched, self.rows(base, touched))
            except Outdated:
                continue
