"""Parquet tables that are updated incrementally in numbered batches.

Each batch has its own folder and becomes visible only once committed. A partial write leaves the table
unchanged, and rewriting a batch overwrites it, so retries are idempotent.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import latest_per_key
from levybook.runtime import collect_bounded, create_local_df
from levybook.sources import filesystem

MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class AppendTable:
    """A table that is the union of its batches, stored under `path/batch=N/`."""

    spark: SparkSession
    path: str
    schema: str

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than `before`."""
        markers = filesystem.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        ids = (int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers)
        return sorted(
            batch_id for batch_id in ids if before is None or batch_id < before
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
        return self.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.read_batches(self.batch_ids(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_local_df(self.spark, [], schema)
        folders = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row from the latest batch for each non-null key.

    A batch writes only its own rows, so its cost is independent of table size. After `max_changes` change
    batches, the next one also writes a full snapshot to keep reads fast. Folders older than the latest
    snapshot are never read again and can be removed by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_changes: int = 20

    def next_batch_id(self) -> int:
        return (
            max(self._snapshots.batch_ids() + self._changes.batch_ids(), default=-1) + 1
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `df`, which must have unique keys, and read back the written rows."""
        snapshot_id, change_ids = self._current_batches(before=batch_id)
        if snapshot_id is None:
            return self._snapshots.write(df, batch_id)
        written_df = self._changes.write(df, batch_id)
        if len(change_ids) >= self.max_changes:
            self._snapshots.write(
                self._merge(snapshot_id, [*change_ids, batch_id]), batch_id
            )
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self._merge(*self._current_batches(before))

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots", self.schema)

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/changes", self.schema)

    def _current_batches(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the IDs of the latest snapshot and later change batches. The first batch is always a snapshot."""
        snapshot_id = max(self._snapshots.batch_ids(before), default=None)
        if snapshot_id is None:
            return None, []
        return snapshot_id, [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > snapshot_id
        ]

    def _merge(self, snapshot_id: int | None, change_ids: list[int]) -> DataFrame:
        snapshot = self._snapshots.read_batches(
            [] if snapshot_id is None else [snapshot_id]
        ).drop("batch")
        if not change_ids:
            return snapshot
        changes = self._changes.read_batches(change_ids)
        value_cols = [name for name in snapshot.columns if name not in self.keys]
        latest_df = (
            latest_per_key(changes, self.keys, ["batch"], value_cols)
            if len(change_ids) > 1
            else changes
        )
        unchanged_df = snapshot.join(
            changes.select(*self.keys), list(self.keys), "anti"
        )
        return unchanged_df.unionByName(latest_df.drop("batch")).select(
            snapshot.columns
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A table in which each batch reads and overwrites only the specified partitions.

    `partition` is a SQL expression for a row's integer partition value. Each partition is stored entirely in the
    folder of the last batch to write it, so small files never accumulate. A manifest tracks these folders to avoid
    listing them. Folders not in the manifest are never read again and can be removed by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def touched_by(self, df: DataFrame) -> set[str]:
        partitions = df.selectExpr(f"string({self.partition})").distinct()
        return {
            partition
            for (partition,) in collect_bounded(
                partitions, MAX_PARTITIONS, "partitions"
            )
        }

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all). Pass the running batch's ID as `before` for their prior state."""
        folders = self._folders(before)
        paths = [
            f"{self.path}/{folders[x]}/part={x}"
            for x in folders
            if partitions is None or x in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Overwrite the given partitions with `df` and read them back."""
        before = self._folders(batch_id)
        folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("part", F.expr(self.partition)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(f"{self.path}/{folder}", partitionBy="part")
        written = [
            path.rpartition("=")[2]
            for path in filesystem.glob(self.spark, f"{self.path}/{folder}/part=*")
        ]
        after = {x: before[x] for x in before if x not in partitions} | dict.fromkeys(
            written, folder
        )
        manifest = {
            "partition": self.partition,
            "batch": batch_id,
            "before": before,
            "after": after,
        }
        filesystem.write_json(self.spark, f"{self.path}/_folders.json", manifest)
        return self.read(partitions)

    def merge(
        self, df: DataFrame, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite affected partitions with `merge_fn` applied to their existing rows plus `df`. Reads `df` twice."""
        partitions = self.touched_by(df)
        self.replace(
            partitions,
            merge_fn(df.unionByName(self.read(partitions, before=batch_id))),
            batch_id,
        )

    def _folders(self, before: int | None) -> dict[str, str]:
        manifest = filesystem.read_json(self.spark, f"{self.path}/_folders.json")
        if manifest and manifest["partition"] != self.partition:
            raise ValueError(f"{self.path} is partitioned by {manifest['partition']}")
        return (
            manifest["before" if manifest["batch"] == before else "after"]
            if manifest
            else {}
        )
