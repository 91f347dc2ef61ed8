"""Scrape each parcel's billed amount, partitioned by ZIP so that a long crawl can resume."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.operators.keys import join_lookup, anti_join_by_key
from levybook.operators.ordering import ordered_scan
from levybook.operators.skew import JoinSide, salted_join, salted_join_all
from levybook.plans.pages import SCRAPE_CRAWL, AmountLookup, make_log_lookup
from levybook.plans.roll import load_roll
from levybook.runtime import materialize, create_scratch_folder, create_local_df
from levybook.sources.partitioned import PartitionedFolder
from levybook.sources.tables import PARCEL_COLUMNS, SCHEMAS, read_table

log = logging.getLogger(__name__)

NULL_ZIP_PARTITION = "None"
# Parcels without a usable ZIP are easy to overlook when ZIPs are selected manually.
MISSING_ZIP_VALUES = ("N/A", None)


def open_scrape_folder(spark: SparkSession, path: str) -> PartitionedFolder:
    return PartitionedFolder(spark, path, "results", SCHEMAS["scraped_taxes"])


def zip_partition() -> Column:
    return F.coalesce("situs_zip", F.lit(NULL_ZIP_PARTITION))


def with_amounts(worklist: DataFrame, amounts: AmountLookup) -> DataFrame:
    """Add each row's billed amount as `tax_2023`."""
    amount_side = JoinSide(
        amounts(worklist, SCRAPE_CRAWL).withColumnRenamed("amount", "tax_2023"),
        "left",
        repeats=False,
    )
    return salted_join_all(worklist, "parcel_no", amount_side)


def scrape_pending(
    roll: DataFrame,
    amounts: AmountLookup,
    folder: PartitionedFolder,
    wave_rows: int | None = None,
) -> DataFrame:
    """Scrape every ZIP in the roll that has no completed partition and return the added rows.

    By default all ZIPs are processed in one job, which suits amounts read from a log. A live crawl takes days, so
    set `wave_rows` to write ZIPs in batches of about that many rows. An interruption then loses only the current batch.
    """
    pending = anti_join_by_key(
        _build_worklist(roll), _get_finished_partitions(folder), ["results"]
    )
    zip_batches = (
        list(_batch_zips(folder.sizes(pending), wave_rows)) if wave_rows else []
    )
    batch_dfs = [
        pending.filter(F.col("results").isin(zip_batch)) for zip_batch in zip_batches
    ] or [pending]
    return reduce(
        DataFrame.union,
        [_scrape_partitions(batch_df, amounts, folder) for batch_df in batch_dfs],
    )


def rescrape(
    roll: DataFrame,
    amounts: AmountLookup,
    folder: PartitionedFolder,
    zips: Sequence[str | None],
) -> DataFrame:
    """Overwrite the partitions of the given ZIPs, completed or not, and return the new rows."""
    zip_filter = F.col("situs_zip").isin(
        [zip_code for zip_code in zips if zip_code is not None]
    )
    if None in zips:
        zip_filter |= F.col("situs_zip").isNull()
    partitions = [
        NULL_ZIP_PARTITION if zip_code is None else zip_code for zip_code in zips
    ]
    return _scrape_partitions(
        _build_worklist(roll).filter(zip_filter), amounts, folder, partitions
    )


def find_missed_rows(roll: DataFrame, folder: PartitionedFolder) -> DataFrame:
    """Return roll rows in completed ZIPs whose parcel is not in any partition, e.g. after a new roll delivery."""
    finished_zip_rows = join_lookup(
        _build_worklist(roll).filter("parcel_no IS NOT NULL"),
        _get_finished_partitions(folder),
        ["results"],
        "semi",
    )
    return salted_join(
        finished_zip_rows,
        folder.read().select("parcel_no").distinct(),
        "parcel_no",
        "anti",
    )


def catch_up(
    roll: DataFrame, amounts: AmountLookup, folder: PartitionedFolder
) -> DataFrame:
    """Scrape the rows from `find_missed_rows`, append them to their partitions and return the added rows."""
    folder.finish_adding()
    rows = _materialize_amounts(materialize(find_missed_rows(roll, folder)), amounts)
    for partition, row_count in sorted(folder.sizes(rows).items()):
        log.info("finished ZIP %r missed %d rows", partition, row_count)
    folder.add(rows.drop("row_id"))
    return rows


def build_zip_queue(roll: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the scrape status of each ZIP in the roll. `queue_no` ranks pending ZIPs, largest first."""
    roll_counts = (
        roll.groupBy("situs_zip")
        .agg(F.count("*").alias("row_count"))
        .withColumn("results", zip_partition())
    )
    scraped_counts = scraped.groupBy("results").agg(F.count("*").alias("scraped_count"))
    zip_status = roll_counts.join(scraped_counts, "results", "left").selectExpr(
        "situs_zip",
        "row_count",
        "coalesce(scraped_count, 0) AS scraped_count",
        "scraped_count IS NOT NULL AS done",
        "struct(-row_count, situs_zip IS NULL, situs_zip) AS priority",
        "1 AS zips",
    )
    return ordered_scan(zip_status, ["done"], ["priority"], sums=["zips"]).selectExpr(
        "situs_zip",
        "row_count",
        "scraped_count",
        "done",
        "if(done, NULL, int(running_zips)) AS queue_no",
    )


def restore_scrape_folder(
    spark: SparkSession, tables_dir: str, path: str
) -> PartitionedFolder:
    """Rebuild an earlier crawl's partitioned folder from the `scraped_taxes` table."""
    folder = open_scrape_folder(spark, path)
    folder.fill(read_table(spark, tables_dir, "scraped_taxes"))
    return folder


def zip_work_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which ZIPs have been scraped and the processing order of the rest."""
    return build_zip_queue(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "scraped_taxes")
    )


def tax_scrape_pending_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume an interrupted scrape and return the added rows."""
    folder = restore_scrape_folder(
        spark, tables_dir, create_scratch_folder(spark, "scrape")
    )
    amounts = make_log_lookup(read_table(spark, tables_dir, "bill_pages"))
    return scrape_pending(load_roll(spark, tables_dir), amounts, folder)


def tax_rescrape_listed_zips(
    spark: SparkSession,
    tables_dir: str,
    zips: Sequence[str | None] = MISSING_ZIP_VALUES,
) -> DataFrame:
    """Rescrape the given ZIPs and return all rows in the updated folder."""
    folder = restore_scrape_folder(
        spark, tables_dir, create_scratch_folder(spark, "scrape")
    )
    amounts = make_log_lookup(read_table(spark, tables_dir, "bill_pages"))
    rescrape(load_roll(spark, tables_dir), amounts, folder, zips)
    return folder.read().withColumn("acres_clean", number("acres_clean"))


def tax_scrape_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append parcels missing from completed ZIPs after a roll update and return the added rows."""
    folder = restore_scrape_folder(
        spark, tables_dir, create_scratch_folder(spark, "scrape")
    )
    return catch_up(
        load_roll(spark, tables_dir),
        make_log_lookup(read_table(spark, tables_dir, "bill_pages")),
        folder,
    )


def _get_finished_partitions(folder: PartitionedFolder) -> DataFrame:
    return create_local_df(
        folder.spark, [(value,) for value in folder.finished()], "results string"
    )


def _build_worklist(roll: DataFrame) -> DataFrame:
    return roll.select("row_id", *PARCEL_COLUMNS, zip_partition().alias("results"))


def _batch_zips(zip_sizes: Mapping[str, int], wave_rows: int) -> Iterator[list[str]]:
    """Yield batches of ZIPs, largest ZIP first, closing each batch once it has at least `wave_rows` rows."""
    batch, row_count = [], 0
    for zip_code in sorted(
        zip_sizes, key=lambda zip_code: (-zip_sizes[zip_code], zip_code)
    ):
        batch.append(zip_code)
        row_count += zip_sizes[zip_code]
        if row_count >= wave_rows:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


def _materialize_amounts(worklist: DataFrame, amounts: AmountLookup) -> DataFrame:
    return materialize(
        with_amounts(worklist, amounts).select(
            "row_id", *PARCEL_COLUMNS, "tax_2023", "results"
        )
    )


def _scrape_partitions(
    worklist: DataFrame,
    amounts: AmountLookup,
    folder: PartitionedFolder,
    partitions: Iterable[str] = (),
) -> DataFrame:
    rows = _materialize_amounts(worklist, amounts)
    for partition, row_count in sorted(
        folder.replace(rows.drop("row_id"), partitions).items()
    ):
        log.info("scraped ZIP %r: %d rows", partition, row_count)
    return rows
