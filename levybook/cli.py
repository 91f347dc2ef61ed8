"""Command-line interface for the full pipeline, individual queries and streaming jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from levybook.catalog import QUERIES
from levybook.operators.fixed_width import load_record_layouts
from levybook.plans.full_run import STAGES, archive_run, run_pipeline
from levybook.plans.pages import make_live_lookup
from levybook.plans.scrape import NULL_ZIP_PARTITION
from levybook.plans.validation import get_expected_taxes
from levybook.session import build_session
from levybook.sources.deliveries import Delivery
from levybook.sources.files import store_csv, store_parquet
from levybook.sources.web import BillSite
from levybook.streaming.crawl import (
    follow_bursts,
    follow_discrepancies,
    follow_fetch_state,
    follow_health,
)
from levybook.streaming.jobs import StreamJob
from levybook.streaming.roll import follow_roll
from levybook.streaming.treasurer import follow_extract

# About an hour of requests at the site's default request rate.
LIVE_WAVE_ROWS = 200_000
PLAIN_STREAMS = {
    "roll": follow_roll,
    "fetch-state": follow_fetch_state,
    "health": follow_health,
    "bursts": follow_bursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    options.action(build_session(options.master), options)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    live_lookup = (
        make_live_lookup(BillSite(options.site), f"{options.output}/bill_pages")
        if options.site
        else None
    )
    row_counts = run_pipeline(
        spark,
        options.source,
        options.output,
        amounts=live_lookup,
        until=options.until,
        redo=options.redo,
        rescrape_zips=[
            None if zip_code == NULL_ZIP_PARTITION else zip_code
            for zip_code in options.rescrape
        ],
        wave_rows=LIVE_WAVE_ROWS if live_lookup else None,
        single_file=options.single_file,
        add_missed=options.add_missed,
    )
    for stage, row_count in row_counts.items():
        print(f"{stage:12}{row_count:>14,} rows")


def _query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](spark, options.tables)
    if options.csv:
        print(
            f"{store_csv(result_df, options.csv, options.single_file).row_count:,} rows in {options.csv}"
        )
    elif options.parquet:
        print(
            f"{store_parquet(result_df, options.parquet).row_count:,} rows in {options.parquet}"
        )
    else:
        result_df.show()


def _archive_command(spark: SparkSession, options: argparse.Namespace) -> None:
    archive_run(spark, options.source, options.output, options.tables)


def _export_command(spark: SparkSession, options: argparse.Namespace) -> None:
    Delivery(spark, options.source).fill(options.tables)


def _follow_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
        job.result().show()


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    if options.stream == "extract":
        layouts = load_record_layouts(
            Delivery(spark, options.source).read("record_layouts")
        )
        return follow_extract(spark, options.inbox, options.output, layouts)
    if options.stream == "discrepancies":
        expected_df = get_expected_taxes(spark.read.parquet(options.net_taxes))
        return follow_discrepancies(spark, options.inbox, options.output, expected_df)
    return PLAIN_STREAMS[options.stream](spark, options.inbox, options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="levybook", description="Build and check a county's parcel tax table."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made queries")

    run_parser = subparsers.add_parser(
        "run", help="go from the raw files to the final table, resuming an earlier run"
    )
    run_parser.add_argument("source", help="the folder of raw files")
    run_parser.add_argument(
        "output", help="the folder that receives one sub-folder per stage"
    )
    run_parser.add_argument(
        "--until", choices=STAGES, default="categorize", help="the last stage to run"
    )
    run_parser.add_argument(
        "--redo",
        choices=STAGES,
        nargs="+",
        default=[],
        help="stages to run although they finished",
    )
    run_parser.add_argument(
        "--rescrape",
        nargs="+",
        default=[],
        metavar="ZIP",
        help="ZIPs to scrape again; None for no ZIP",
    )
    run_parser.add_argument(
        "--add-missed",
        action="store_true",
        help="scrape the parcels that finished ZIPs lack",
    )
    run_parser.add_argument(
        "--site",
        metavar="URL",
        help="request bills from this address, with {parcel} for the number",
    )
    run_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write the final table as one CSV file",
    )
    run_parser.set_defaults(action=_run_command)

    query_parser = subparsers.add_parser(
        "query", help="show or store the result of one query"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'list'"
    )
    query_parser.add_argument("tables", help="the folder of Parquet source tables")
    output_group = query_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="overwrite this folder with header CSV"
    )
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="overwrite this folder with Parquet"
    )
    query_parser.add_argument(
        "--single-file", action="store_true", help="write the CSV as one file"
    )
    query_parser.set_defaults(action=_query_command)

    archive_parser = subparsers.add_parser(
        "archive",
        help="store a run's raw files and scrape as the tables that 'query' reads",
    )
    archive_parser.add_argument("source", help="the folder of raw files")
    archive_parser.add_argument(
        "output", help="the output folder of a run that has finished its scrape"
    )
    archive_parser.add_argument(
        "tables", help="a new folder for the Parquet source tables"
    )
    archive_parser.set_defaults(action=_archive_command)

    export_parser = subparsers.add_parser(
        "export", help="lay Parquet source tables out as the raw files that 'run' reads"
    )
    export_parser.add_argument("tables", help="the folder of Parquet source tables")
    export_parser.add_argument("source", help="a new folder for the raw files")
    export_parser.set_defaults(action=_export_command)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a table up to date from the files arriving in a folder"
    )
    follow_parser.set_defaults(action=_follow_command)
    stream_subparsers = follow_parser.add_subparsers(dest="stream", required=True)
    for name in [*PLAIN_STREAMS, "extract", "discrepancies"]:
        stream_parser = stream_subparsers.add_parser(name)
        stream_parser.add_argument(
            "inbox", help="the folder into which files are moved"
        )
        stream_parser.add_argument(
            "output", help="the folder of the table and its checkpoint"
        )
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as '1 minute'; else catch up once",
        )
    stream_subparsers.choices["extract"].add_argument(
        "source", help="the folder of raw files that holds record_layouts/"
    )
    stream_subparsers.choices["discrepancies"].add_argument(
        "net_taxes", help="a run's treasurer/net_taxes table"
    )
    return parser
