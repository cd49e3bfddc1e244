"""Parquet datasets updated in numbered batches, for streaming and incremental merges.

Each batch is an immutable folder that becomes visible once its write commits. Writes are therefore idempotent,
interrupted writes are invisible to readers, and an update costs only its own size rather than a full table
rewrite. A manifest next to the batches tracks the most recent ones, so that neither a new batch nor a restart has
to list the full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from vitrine.operators.joins import lookup_join, anti_join_recent_keys
from vitrine.sources import datasets, files

BATCH_COLUMN = "batch_no"
REMEMBERED_BATCHES = 64

_RECENT_BATCHES_FILE = "_recent_batches"


def list_committed_batches(
    spark: SparkSession, folder: str, after: int = -1
) -> list[int]:
    """Return committed batch numbers above ``after``, ascending. Scans the folder only if the manifest is not enough."""
    recent = list_recent_batches(spark, folder)
    needs_full_scan = len(recent) >= REMEMBERED_BATCHES and recent[0] > after
    return [
        batch_no
        for batch_no in (
            _scan_committed_batches(spark, folder) if needs_full_scan else recent
        )
        if batch_no > after
    ]


def list_recent_batches(spark: SparkSession, folder: str) -> list[int]:
    """Return the last ``REMEMBERED_BATCHES`` committed batches. Scans if the manifest is missing or truncated."""
    manifest = files.read_text_file(spark, files.join(folder, _RECENT_BATCHES_FILE))
    if manifest and manifest.endswith("\n"):
        return sorted(
            _filter_committed(
                spark, folder, [int(number) for number in manifest.split()]
            )
        )[-REMEMBERED_BATCHES:]
    return _scan_committed_batches(spark, folder)[-REMEMBERED_BATCHES:]


def _scan_committed_batches(spark: SparkSession, folder: str) -> list[int]:
    name_parts = [name.partition("=") for name in files.child_names(spark, folder)]
    return _filter_committed(
        spark,
        folder,
        sorted(
            int(number) for prefix, _, number in name_parts if prefix == BATCH_COLUMN
        ),
    )


def _filter_committed(spark: SparkSession, folder: str, begun: list[int]) -> list[int]:
    """Drop trailing uncommitted batches. Writes are sequential, so only the last ones can be incomplete."""
    while begun and get_batch_location(spark, folder, begun[-1]) is None:
        begun.pop()
    return begun


def get_batch_location(spark: SparkSession, folder: str, batch_no: int) -> str | None:
    """Return the path to a batch's files, or None if it has not been committed."""
    return datasets.current_version_path(spark, _batch_path(folder, batch_no))


def _batch_path(folder: str, batch_no: int) -> str:
    return files.join(folder, f"{BATCH_COLUMN}={batch_no}")


class BatchLog:
    """An append-only dataset partitioned as ``<folder>/batch_no=<n>``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = StructType(
            [*schema.toNullable(), StructField(BATCH_COLUMN, LongType())]
        )
        self._columns = schema.names

    def batches(self, after: int = -1) -> list[int]:
        return list_committed_batches(self.spark, self.folder, after)

    def latest(self) -> list[int]:
        """Return the latest batch number as a single-element list, or an empty list if there is none."""
        return list_recent_batches(self.spark, self.folder)[-1:]

    def append(self, rows: DataFrame, batch_no: int) -> bool:
        """Write ``rows`` as batch ``batch_no``. If it is already committed, do nothing and return False."""
        if get_batch_location(self.spark, self.folder, batch_no):
            return False
        # Write the manifest first, so that a crash cannot leave a committed batch missing from it.
        started_batches = [*list_recent_batches(self.spark, self.folder), batch_no]
        files.write_text_file(
            self.spark,
            files.join(self.folder, _RECENT_BATCHES_FILE),
            " ".join(map(str, started_batches)) + "\n",
        )
        datasets.write_version(
            self.spark,
            rows.select(*self._columns).write,
            _batch_path(self.folder, batch_no),
        )
        return True

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(self.batches() if batches is None else batches).drop(
            BATCH_COLUMN
        )

    def read_latest(self) -> DataFrame:
        return self.read(self.latest())

    def read_numbered(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        if not batches:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(
            *[
                get_batch_location(self.spark, self.folder, batch_no)
                for batch_no in batches
            ]
        )


class KeyedTable:
    """A merge-on-read table in which a batch replaces all rows for the keys it contains. Keys need not be unique.

    Reads merge the latest snapshot with subsequent changes. Every ``snapshot_every`` batches, the table is compacted
    into a new snapshot; batch folders older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._snapshots = BatchLog(spark, files.join(folder, "snapshots"), schema)
        change_schema = StructType([*schema, StructField("_deleted", BooleanType())])
        self._changes = BatchLog(spark, files.join(folder, "changes"), change_schema)

    def read(self) -> DataFrame:
        snapshot_batches, change_batches = self._current_batches()
        snapshot = self._snapshots.read(snapshot_batches)
        if not change_batches:
            return snapshot
        changes = self._changes.read_numbered(change_batches)
        unchanged = anti_join_recent_keys(snapshot, changes, self.keys)
        if len(change_batches) > 1:
            latest_per_key = changes.groupBy(*self.keys).agg(
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
            )
            changes = lookup_join(
                changes,
                latest_per_key,
                [*self.keys, BATCH_COLUMN],
                "left_semi",
                match_nulls=True,
            )
        return unchanged.unionByName(
            changes.filter(~col("_deleted")).drop("_deleted", BATCH_COLUMN)
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Atomically upsert ``rows`` by key and delete the keys in ``deleted``.

        Streaming callers pass their ``batch_no`` for idempotency: a replayed batch is skipped and returns False.
        """
        snapshot_batches, change_batches = self._current_batches()
        latest_batch_no = max(snapshot_batches + change_batches, default=-1)
        batch_no = latest_batch_no + 1 if batch_no is None else batch_no
        if batch_no <= latest_batch_no:
            return False
        if not snapshot_batches:
            self._snapshots.append(rows, batch_no)
            return True
        changes = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes, batch_no)
        if len(change_batches) + 1 >= self.snapshot_every:
            self._snapshots.append(self.read(), batch_no)
        return True

    def latest_batch(self) -> int:
        """Return the last committed batch number, or -1 if there is none."""
        snapshot_batches, change_batches = self._current_batches()
        return max(snapshot_batches + change_batches, default=-1)

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot (at most one) and of the changes after it."""
        snapshot_batches = self._snapshots.latest()
        return snapshot_batches, self._changes.batches(
            after=max(snapshot_batches, default=-1)
        )
