"""Parquet tables that are updated in batches and tolerate restarts and replays.

Each batch is written to its own directory and is committed once Spark writes the `_SUCCESS` marker.
Committed directories are immutable, so readers always see the last committed state and batch
writes are idempotent. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from shelfloom.operators.joins import find_hot_keys, skew_lookup_join
from shelfloom.sources import files
from shelfloom.sources.schemas import to_struct_type, with_column
from shelfloom.sources.sizes import is_broadcastable
from shelfloom.sources.tables import create_small_df

INITIAL_VERSION = -1
_BATCH_PREFIX = "batch="


class AppendTable:
    """An append-only table of numbered batches, each written exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema)
        self._known_finished: set[int] = set()

    def folder(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self._path}/{_BATCH_PREFIX}{batch_id}"

    def __contains__(self, batch_id: int) -> bool:
        if batch_id in self._known_finished:
            return True
        if files.exists(self._spark, f"{self.folder(batch_id)}/_SUCCESS"):
            self._known_finished.add(batch_id)
        return batch_id in self._known_finished

    def batches(self, after: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_names(self._spark, self._path)
        batch_ids = sorted(
            int(n.removeprefix(_BATCH_PREFIX))
            for n in names
            if n.startswith(_BATCH_PREFIX)
        )
        return [
            batch_id
            for batch_id in batch_ids
            if (after is None or batch_id > after) and batch_id in self
        ]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, overwriting any partial write."""
        if batch_id not in self:
            writer = df.select(*self._schema.names).write.mode("overwrite")
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            writer.parquet(self.folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in a `batch` column."""
        schema = with_column(self._schema, "batch", LongType())
        if not batch_ids:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self.folder, batch_ids))


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    A merge writes only the changed rows. After `snapshot_every` merges they are compacted into a
    new full snapshot, which bounds the cost of a read. The table version is the ID of the last
    merged batch, and earlier versions remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        snapshot_every: int = 16,
    ):
        schema = to_struct_type(schema)
        change_schema = with_column(schema, "_deleted", BooleanType())
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(spark, f"{path}/changes", change_schema)
        self._columns = schema.names
        self._key = key
        self._snapshot_every = snapshot_every
        self._hot_keys: list[Any] | None = None

    def _parts(self, version: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the snapshot, if any, and the later changes that make up a version."""

        def filter_to_version(batch_ids: list[int]) -> list[int]:
            return [
                batch_id
                for batch_id in batch_ids
                if version is None or batch_id <= version
            ]

        snapshot_ids = filter_to_version(self._snapshots.batches())[-1:]
        return snapshot_ids, filter_to_version(
            self._changes.batches(after=max(snapshot_ids, default=None))
        )

    def version(self) -> int:
        """Return the ID of the last merged batch, or `INITIAL_VERSION` if there is none."""
        snapshot_ids, change_ids = self._parts()
        return max([INITIAL_VERSION, *snapshot_ids, *change_ids])

    def is_initialized(self) -> bool:
        """Return whether any full snapshot, such as the initial one, has been committed."""
        return bool(self._snapshots.batches())

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot if none exists. Only these rows may have duplicate or null keys."""
        if not self.is_initialized():
            self._snapshots.append(INITIAL_VERSION, df)

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply a batch with at most one upsert or delete per key, unless it was already applied."""
        snapshot_ids, change_ids = self._parts()
        if batch_id > max([INITIAL_VERSION, *snapshot_ids, *change_ids]):
            changes = upserts.withColumn("_deleted", lit(False))
            if deletes is not None:
                tombstones = deletes.select(self._key, lit(True).alias("_deleted"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._changes.append(batch_id, changes)
            change_ids.append(batch_id)
        if len(change_ids) >= self._snapshot_every:
            self._snapshots.append(change_ids[-1], self.read())

    def history(self) -> DataFrame:
        """Return every row ever upserted. A merge updates the history and the table atomically."""
        return self._changes.read().where(~col("_deleted")).drop("_deleted")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        snapshot_ids, change_ids = self._parts(version)
        if not change_ids:
            return self._snapshots.read_batches(snapshot_ids).select(*self._columns)
        changes = latest = self._changes.read_batches(change_ids)
        if len(change_ids) > 1:
            newest_first = Window.partitionBy(self._key).orderBy(desc("batch"))
            latest = changes.withColumn("_age", row_number().over(newest_first)).where(
                "_age = 1"
            )
        upserts = latest.where(~col("_deleted")).select(*self._columns)
        if not snapshot_ids:
            return upserts
        snapshot = self._snapshots.read_batches(snapshot_ids)
        changed_keys = changes.select(self._key)
        # Only the initial rows can have duplicate keys, so hot keys can be reused across snapshots.
        if self._hot_keys is None and not is_broadcastable(changed_keys):
            self._hot_keys = find_hot_keys(snapshot, self._key)
        unchanged = skew_lookup_join(
            snapshot, changed_keys, self._key, "left_anti", hot=self._hot_keys
        )
        return upserts.unionByName(unchanged.select(*self._columns))
