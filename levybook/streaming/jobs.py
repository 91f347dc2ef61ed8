"""Run streaming jobs, either continuously or by replaying a table as a series of file deliveries."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from levybook.runtime import create_scratch_folder, work_folder
from levybook.sources import filesystem

DELIVERY_COLUMN = "delivery"
DELIVERY_COUNT = 3
# Cap the micro-batch size so that a failure late in a backlog doesn't lose all progress.
MAX_BYTES_PER_BATCH = 256 << 30
# Parcel tables are partitioned by book because deliveries and crawls go by area. A large roll can use 1,000 buckets.
BOOK_BUCKETS = 16


class StreamJob(NamedTuple):
    """A streaming DataFrame, its micro-batch handler, and a reader for the table it maintains.

    Progress is checkpointed in `output`/_checkpoint. On restart, Spark passes the incomplete batch to `store` again
    with the same batch ID, and the `sources.batches` tables overwrite it, giving exactly-once results.
    """

    changes: DataFrame
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output: str

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given `DataStreamWriter.trigger` options, such as processingTime="1 minute"."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.store)
        return (
            writer.option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, and stop."""
        self.start(availableNow=True).awaitTermination()


def book_partition_sql(buckets: int) -> str:
    """Return a SQL expression that hashes the book prefix of `parcel_no` into a partition bucket."""
    return f"pmod(hash(left(parcel_no, 3)), {buckets})"


def inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for an inbox that files, or whole folders of files, are moved into."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )


def replay_as_stream(
    df: DataFrame,
    order_column: str,
    writer_factory: Callable[[DataFrame], DataFrameWriter],
    job_factory: Callable[[str, str], StreamJob],
    delivery_count: int = DELIVERY_COUNT,
) -> DataFrame:
    """Replay `df` through `job_factory(inbox, output)` as files ordered by `order_column`, and return the result.

    The job is stopped after each delivery and resumed from its checkpoint for the next.
    """
    spark = df.sparkSession
    min_value, max_value = (
        float(bound or 0)
        for bound in df.agg(F.min(order_column), F.max(order_column)).first()
    )
    delivery = F.floor(
        (F.col(order_column) - min_value) / (max_value - min_value + 1) * delivery_count
    )
    with work_folder(spark, "deliveries") as folder:
        writer_factory(df.withColumn(DELIVERY_COLUMN, delivery)).partitionBy(
            DELIVERY_COLUMN
        ).save(f"{folder}/waiting")
        inbox = filesystem.make_folder(spark, f"{folder}/inbox")
        job = job_factory(inbox, create_scratch_folder(spark, "stream"))
        staged_dirs = filesystem.glob(spark, f"{folder}/waiting/{DELIVERY_COLUMN}=*")
        for index, staged_dir in sorted(
            (int(path.rpartition("=")[2]), path) for path in staged_dirs
        ):
            filesystem.move(spark, staged_dir, f"{inbox}/{index}")
            job.catch_up()
    return job.result()
