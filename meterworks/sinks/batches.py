"""Tables with idempotent appends and upserts, written in numbered batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks import folders
from meterworks.errors import MissingInputError
from meterworks.operators.lookup import join_unique
from meterworks.schema import column
from meterworks.scratch import SizedFrame
from meterworks.sinks.buckets import read_bucketed, replace_bucketed
from meterworks.sinks.files import replace_table

_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one partition per batch. Readers see committed batches only."""

    spark: SparkSession
    path: str
    batch_column: str = "batch"

    def batches(self) -> list[int]:
        markers = folders.glob_paths(
            self.spark, f"{self.folder('*')}/{folders.SUCCESS_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        return folders.is_complete(self.spark, self.folder(batch_id))

    def add(self, batch_id: int, df: DataFrame) -> int:
        """Write a batch unless it is already committed, and return the number of rows added."""
        return 0 if self.has(batch_id) else replace_table(df, self.folder(batch_id))

    def read(
        self, batch_ids: Sequence[int] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches (all committed batches by default), including the batch ID column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise MissingInputError(f"{self.path} holds no finished batch")
        return self.spark.read.load(
            list(map(self.folder, batch_ids)), "parquet", schema, basePath=self.path
        )

    def folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{self.batch_column}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by writing only the changed rows.

    Changes are spread across all keys, so rewriting the affected files would rewrite the whole
    table for every batch. Instead, reads merge the latest snapshot with later changes, which are
    compacted into a new snapshot every ``snapshot_every`` batches. Snapshots are bucketed by key,
    so the merge shuffles only the changes. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots", "version")
        self._changes = BatchTable(spark, f"{path}/changes", "version")

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0."""
        self._add_snapshot(0, df)

    def version(self) -> int:
        return max(self._changes.batches(), default=0)

    def has(self, version: int) -> bool:
        return self._changes.has(version)

    def add(
        self, version: int, upserts: DataFrame, removed: DataFrame | None = None
    ) -> int:
        """Apply ``upserts`` and delete the keys in ``removed`` as ``version`` (>= 1); return the total change count.

        Keys must be unique across both inputs. A committed version is immutable.
        """
        changes = upserts.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*self._keys, F.lit(True).alias(_TOMBSTONE_COLUMN)), True
            )
        change_count = self._changes.add(version, changes)
        if version % self._snapshot_every == 0:
            self._add_snapshot(version, self.read(version))
        return change_count

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return (
            self._changes.read([version])
            .where(~F.col(_TOMBSTONE_COLUMN))
            .drop("version", _TOMBSTONE_COLUMN)
        )

    def read(
        self, version: int | None = None, of_keys: SizedFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). ``of_keys`` pre-filters the snapshot and changes."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if of_keys is None
                else join_unique(df, of_keys, self._keys, "left_semi")
            )

        version = self.version() if version is None else version
        base_versions = [v for v in self._snapshots.batches() if v <= version][-1:]
        change_versions = [
            v
            for v in self._changes.batches()
            if max(base_versions, default=0) < v <= version
        ]
        if not base_versions:
            return (
                self._newest(filter_by_keys(self._changes.read(change_versions)))
                .where(~F.col(_TOMBSTONE_COLUMN))
                .drop(_TOMBSTONE_COLUMN)
            )
        snapshot, num_buckets = read_bucketed(
            self._spark, self._snapshots.folder(base_versions[0])
        )
        if not change_versions:
            return filter_by_keys(snapshot)
        changes = filter_by_keys(self._changes.read(change_versions)).repartition(
            num_buckets, *self._keys
        )
        columns = [column(name) for name in snapshot.columns]
        unchanged = (
            filter_by_keys(snapshot)
            .join(changes, self._keys, "left_anti")
            .select(columns)
        )
        return unchanged.union(
            self._newest(changes).where(~F.col(_TOMBSTONE_COLUMN)).select(columns)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(self._keys))
        return (
            changes.withColumn("_newest", latest_version)
            .where("version = _newest")
            .drop("version", "_newest")
        )

    def _add_snapshot(self, version: int, df: DataFrame) -> None:
        if not self._snapshots.has(version):
            replace_bucketed(df, self._snapshots.folder(version), self._keys)
