"""A CSV dataset partitioned by one column, which jobs write incrementally, a few partitions at a time."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.runtime import collect_bounded
from levybook.sources import filesystem
from levybook.sources.files import csv_writer, read_csv

# Twice the number of five-digit ZIP codes. Exceeding this means the partition column does not contain ZIP codes.
MAX_PARTITIONS = 200_000
# NUL is the only illegal path character that Spark doesn't escape, so folder names use a placeholder for it.
NUL, NUL_IN_PATH = "\0", "(NUL-character)"


@dataclass(frozen=True)
class PartitionedFolder:
    """CSV files with headers, partitioned as `path/column=value/`.

    `schema` declares the partition column as a string to preserve leading zeros, spaces and slashes.
    Partitions are added to an in-progress manifest before a write and removed afterwards, so an interrupted
    write never leaves a partial partition that appears complete, even where renames aren't atomic.
    """

    spark: SparkSession
    path: str
    column: str
    schema: str

    def finished(self) -> set[str]:
        """Return the values of all complete partitions without scanning their data."""
        return self._listed() - self._unfinished()

    def read(self) -> DataFrame:
        """Read all complete partitions."""
        df = self._respelled(
            read_csv(self.spark, self.path, self.schema), NUL_IN_PATH, NUL
        )
        unfinished = self._unfinished()
        return (
            df.filter(~F.col(self.column).isin(unfinished).eqNullSafe(True))
            if unfinished
            else df
        )

    def sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of `df` for each partition value."""
        return dict(
            collect_bounded(
                df.groupBy(self.column).count(), MAX_PARTITIONS, "partitions"
            )
        )

    def fill(self, df: DataFrame) -> None:
        """Write the initial data to a new folder."""
        # Rebalance so that small partitions get one file each and skewed ones are spread across tasks.
        rebalanced = self._respelled(df, NUL, NUL_IN_PATH).hint(
            "rebalance", self.column
        )
        csv_writer(rebalanced).partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def replace(self, df: DataFrame, values: Iterable[str] = ()) -> dict[str, int]:
        """Overwrite the partitions present in `df`, truncate any others in `values`, and leave the rest unchanged.

        Returns the row count of each replaced partition. `df` is evaluated twice, so materialize it first.
        """
        counts = dict.fromkeys(values, 0) | self.sizes(df)
        interrupted = set(filesystem.read_json(self.spark, self._note, []))
        filesystem.write_json(
            self.spark, self._note, sorted(interrupted | counts.keys())
        )
        self.fill(df)
        if not all(counts.values()):
            for folder in filesystem.glob(self.spark, f"{self.path}/{self.column}=*"):
                if counts.get(_parse_partition_value(folder)) == 0:
                    csv_writer(df.drop(self.column).filter(F.lit(False))).save(folder)
        filesystem.write_json(
            self.spark, self._note, sorted(interrupted - counts.keys())
        )
        return counts

    def add(self, df: DataFrame) -> None:
        """Append rows to existing partitions. After an interruption, `finish_adding` commits all of them or none."""
        staging_dir = f"_adding/{uuid.uuid4().hex}"
        self.finish_adding()
        replace(self, path=f"{self.path}/{staging_dir}").fill(df)
        filesystem.write_json(self.spark, f"{self.path}/_adding.json", staging_dir)
        self.finish_adding()

    def finish_adding(self) -> None:
        if staging_dir := filesystem.read_json(self.spark, f"{self.path}/_adding.json"):
            for file in filesystem.glob(
                self.spark, f"{self.path}/{staging_dir}/{self.column}=*/part-*"
            ):
                filesystem.move(self.spark, file, file.replace(f"/{staging_dir}/", "/"))
            filesystem.write_json(self.spark, f"{self.path}/_adding.json", None)

    @property
    def _note(self) -> str:
        return f"{self.path}/_unfinished.json"

    def _respelled(self, df: DataFrame, old: str, new: str) -> DataFrame:
        return df.withColumn(
            self.column, F.replace(self.column, F.lit(old), F.lit(new))
        )

    def _listed(self, suffix: str = "") -> set[str]:
        matches = filesystem.glob(self.spark, f"{self.path}/{self.column}=*{suffix}")
        return {_parse_partition_value(path.removesuffix(suffix)) for path in matches}

    def _unfinished(self) -> set[str]:
        # A job interrupted while writing directly to a partition leaves a _temporary folder behind.
        return self._listed("/_temporary") | set(
            filesystem.read_json(self.spark, self._note, [])
        )


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.rpartition("=")[2]).replace(NUL_IN_PATH, NUL)
