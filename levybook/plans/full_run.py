"""Resumable end-to-end pipeline from the county's raw files to the final table.

See `sources.deliveries` for the source folder layout. Each stage writes to an output subfolder named after it,
and reads only persisted data.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from levybook.operators.fixed_width import load_record_layouts
from levybook.plans.backfill import write_backfill
from levybook.plans.categorize import categorize
from levybook.plans.charges import select_table_charges, net_taxes
from levybook.plans.consolidate import consolidate_folder
from levybook.plans.layer import LAYER_ATTRIBUTES, ingest_layer
from levybook.plans.pages import AmountLookup, make_log_lookup
from levybook.plans.roll import ingest_roll
from levybook.plans.scrape import (
    catch_up,
    find_missed_rows,
    rescrape,
    restore_scrape_folder,
    open_scrape_folder,
    scrape_pending,
)
from levybook.plans.treasurer import DISTRICT, MAIN, ingest_extract
from levybook.plans.use_codes import UseCodes
from levybook.plans.validation import validate
from levybook.runtime import run_concurrently, create_scratch_folder, work_folder
from levybook.sources import filesystem
from levybook.sources.deliveries import Delivery
from levybook.sources.files import WriteResult, read_csv, store_csv, store_parquet
from levybook.sources.partitioned import PartitionedFolder
from levybook.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutput:
    """A run's output folder, with one subfolder per stage and a JSON manifest (receipt) per completed stage."""

    spark: SparkSession
    path: str

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def scrape(self) -> PartitionedFolder:
        return open_scrape_folder(self.spark, self.folder("scrape"))

    def receipt(self, stage: str) -> dict | None:
        """Return a stage's manifest, or None if the stage never completed or has since been restarted."""
        return filesystem.read_json(self.spark, f"{self.path}/_receipts/{stage}.json")

    def record(self, stage: str, manifest: dict | None) -> None:
        filesystem.write_json(
            self.spark, f"{self.path}/_receipts/{stage}.json", manifest
        )

    def read_parquet(self, stage: str, table: str = "") -> DataFrame:
        return self.spark.read.schema(self.receipt(stage)["schema"]).parquet(
            f"{self.path}/{stage}/{table}"
        )

    def read_csv(self, stage: str) -> DataFrame:
        return read_csv(
            self.spark, f"{self.path}/{stage}", self.receipt(stage)["schema"]
        )


@dataclass(frozen=True)
class PipelineRun:
    """The source, output and options of a pipeline run, with one method per stage."""

    source: Delivery
    output: RunOutput
    amounts: AmountLookup | None = None
    rescrape_zips: Sequence[str | None] = ()
    wave_rows: int | None = None
    single_file: bool = False
    add_missed: bool = False

    def roll(self) -> WriteResult:
        return ingest_roll(self.source, self.output.folder("roll"))

    def treasurer(self) -> WriteResult:
        """Ingest the extract and write its net taxes. The returned row count is the number of typed records."""
        layouts = load_record_layouts(self.source.read("record_layouts"))
        tables = ingest_extract(
            self.source.read("treasurer_extract"),
            layouts,
            self.output.folder("treasurer"),
        )
        totals = net_taxes(
            select_table_charges(tables[MAIN].rows, tables[DISTRICT].rows)
        )
        result = store_parquet(totals, self.output.folder("treasurer/net_taxes"))
        return WriteResult(
            result.rows, sum(table.row_count for table in tables.values())
        )

    def layer(self) -> WriteResult:
        return ingest_layer(
            self.source.read("parcel_layer", LAYER_ATTRIBUTES),
            self.output.folder("layer"),
        )

    def scrape(self) -> WriteResult:
        """Run the scrape. The returned row count excludes rows in partitions written by earlier runs."""
        roll = self.output.read_parquet("roll")
        folder = self.output.scrape()
        scraped_dfs = (
            [rescrape(roll, self._amounts(), folder, self.rescrape_zips)]
            if self.rescrape_zips
            else []
        )
        has_completed_zips = bool(folder.finished())
        if self.add_missed and has_completed_zips:
            scraped_dfs.append(catch_up(roll, self._amounts(), folder))
        count_missed = (
            find_missed_rows(roll, folder).count
            if has_completed_zips and not self.add_missed
            else lambda: 0
        )
        run_scrape = partial(
            scrape_pending, roll, self._amounts(), folder, self.wave_rows
        )
        missed_count, newly_scraped = run_concurrently(
            roll.sparkSession, count_missed, run_scrape
        )
        if missed_count:
            log.warning(
                "%d rows of the roll are in finished ZIPs but not scraped; --add-missed adds them",
                missed_count,
            )
        scraped = reduce(DataFrame.union, [*scraped_dfs, newly_scraped])
        return WriteResult(scraped, scraped.count())

    def consolidate(self) -> WriteResult:
        return consolidate_folder(
            self.output.scrape(), self.output.folder("consolidate")
        )

    def backfill(self) -> WriteResult:
        return write_backfill(
            self.output.read_parquet("consolidate"),
            self._amounts(),
            self.output.folder("backfill"),
        )

    def validate(self) -> WriteResult:
        backfilled = self.output.read_parquet("backfill")
        totals = self.output.read_parquet("treasurer", "net_taxes")
        return validate(
            backfilled, totals, self._amounts(), self.output.folder("validate")
        )

    def categorize(self) -> WriteResult:
        inputs = run_concurrently(
            self.source.spark,
            lambda: self.output.read_parquet("validate", "verified"),
            lambda: self.output.read_parquet("roll"),
            lambda: self.output.read_csv("layer"),
            lambda: self.source.read("zip_codes", ["zip"]),
            lambda: self.source.read("census_tracts"),
            lambda: UseCodes.from_table(self.source.read("use_code_ranges")),
        )
        return store_csv(
            categorize(*inputs), self.output.folder("categorize"), self.single_file
        )

    def _amounts(self) -> AmountLookup:
        return self.amounts or make_log_lookup(self.source.read("bill_pages"))


class Stage(NamedTuple):
    """A pipeline stage. `needs` lists its upstream stages, and `options` the run settings that affect its output."""

    work: Callable[[PipelineRun], WriteResult]
    needs: tuple[str, ...] = ()
    options: tuple[str, ...] = ()


STAGES = {
    "roll": Stage(PipelineRun.roll),
    "treasurer": Stage(PipelineRun.treasurer),
    "layer": Stage(PipelineRun.layer),
    "scrape": Stage(PipelineRun.scrape, ("roll",)),
    "consolidate": Stage(PipelineRun.consolidate, ("scrape",)),
    "backfill": Stage(PipelineRun.backfill, ("consolidate",)),
    "validate": Stage(PipelineRun.validate, ("backfill", "treasurer")),
    "categorize": Stage(
        PipelineRun.categorize, ("validate", "layer"), options=("single_file",)
    ),
}


def run_pipeline(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    amounts: AmountLookup | None = None,
    until: str = "categorize",
    redo: Collection[str] = (),
    rescrape_zips: Sequence[str | None] = (),
    wave_rows: int | None = None,
    single_file: bool = False,
    add_missed: bool = False,
) -> dict[str, int]:
    """Run the stage `until` and its upstream stages, and return the row count of each.

    A stage is skipped if it already completed with the same options and the current upstream outputs. List it in
    `redo` when its source files change; downstream stages then rerun too. Even then, the scrape keeps its completed
    ZIP partitions, except those in `rescrape_zips`. It warns about new parcels in them, or adds them if `add_missed`.

    Amounts come from the fetch log in the source folder, unless `amounts` supplies another lookup, such as one
    from `pages.make_live_lookup`. For `wave_rows`, see `scrape.scrape_pending`.
    """
    unknown_stages = {until, *redo} - STAGES.keys()
    if unknown_stages:
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; the stages are {list(STAGES)}"
        )
    run_output = RunOutput(spark, output_dir)
    run = PipelineRun(
        Delivery(spark, source_dir),
        run_output,
        amounts,
        rescrape_zips,
        wave_rows,
        single_file,
        add_missed,
    )
    row_counts: dict[str, int] = {}
    for name in [*redo, "scrape"] if rescrape_zips or add_missed else redo:
        run_output.record(name, None)

    def run_stage(name: str) -> str:
        inputs = run_concurrently(
            spark, *(partial(run_stage, upstream) for upstream in STAGES[name].needs)
        )
        inputs += [getattr(run, option) for option in STAGES[name].options]
        manifest = run_output.receipt(name)
        is_up_to_date = manifest is not None and manifest["inputs"] == inputs
        if not is_up_to_date:
            run_output.record(name, None)
            df, row_count = STAGES[name].work(run)
            manifest = {
                "id": uuid.uuid4().hex,
                "inputs": inputs,
                "rows": row_count,
                "schema": df.schema.toDDL(),
            }
            run_output.record(name, manifest)
        log.info(
            "stage %s: %d rows%s",
            name,
            manifest["rows"],
            " (finished earlier)" if is_up_to_date else "",
        )
        row_counts[name] = manifest["rows"]
        return manifest["id"]

    run_stage(until)
    return {name: row_counts[name] for name in STAGES if name in row_counts}


def read_final_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the final table of a completed run using its recorded schema."""
    run_output = RunOutput(spark, output_dir)
    if run_output.receipt("categorize") is None:
        raise ValueError(f"{output_dir} holds no finished run")
    return run_output.read_csv("categorize")


def archive_run(
    spark: SparkSession, source_dir: str, output_dir: str, tables_dir: str
) -> None:
    """Archive a run's raw files, scrape output and fetched pages as the Parquet source tables that queries read."""

    def archive_table(table: str) -> None:
        if table == "scraped_taxes":
            df = RunOutput(spark, output_dir).scrape().read()
        elif table == "bill_pages" and filesystem.exists(
            spark, f"{output_dir}/{table}"
        ):
            # A run that fetches pages live writes its fetch log to the output folder.
            df = Delivery(spark, output_dir).read(table)
        else:
            df = Delivery(spark, source_dir).read(table)
        df.write.parquet(table_path(tables_dir, table))

    run_concurrently(spark, *(partial(archive_table, table) for table in SCHEMAS))


def parcel_tax_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from raw files to the final table, resuming the interrupted crawl."""
    output_dir = create_scratch_folder(spark, "full-run")
    with work_folder(spark, "sources") as source_dir:
        run_concurrently(
            spark,
            lambda: Delivery(spark, source_dir).fill(tables_dir, with_pages=False),
            lambda: restore_scrape_folder(spark, tables_dir, f"{output_dir}/scrape"),
        )
        run_pipeline(
            spark,
            source_dir,
            output_dir,
            amounts=make_log_lookup(read_table(spark, tables_dir, "bill_pages")),
        )
    return read_final_table(spark, output_dir)
