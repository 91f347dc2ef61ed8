"""Tests for streaming jobs with out-of-order files, duplicate deliveries and mid-batch failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from levybook.definitions import build_definition_sql
from levybook.plans.charges import load_net_taxes
from levybook.plans.pages import parse_fetch_outcomes
from levybook.plans.validation import get_expected_taxes
from levybook.runtime import materialize
from levybook.sources.batches import PartitionedTable
from levybook.sources.deliveries import Delivery, format_extract_line
from levybook.sources.files import csv_writer
from levybook.sources.tables import ROLL_COLUMNS, read_table
from levybook.streaming.crawl import (
    follow_bursts,
    follow_discrepancies,
    follow_fetch_state,
    follow_health,
)
from levybook.streaming.roll import follow_roll
from levybook.streaming.treasurer import follow_extract
from tests.builders import CRAWL_START, bill_pages, split_parcel_number, make_raw_roll
from tests.helpers import assert_same_rows, group_by_key, run_sql

STREAMED_TABLES = {
    "stream_roll_ingest": "assessor_roll",
    "stream_treasurer_totals": "treasurer_extract",
    "stream_parcel_fetch_state": "bill_pages",
    "stream_crawl_health": "bill_pages",
    "stream_discrepancy_alerts": "bill_pages",
    "stream_fetch_bursts": "bill_pages",
}
WRITERS = {
    "assessor_roll": csv_writer,
    "treasurer_extract": lambda df: df.select(format_extract_line()).write.format(
        "text"
    ),
    "bill_pages": lambda df: df.write.format("parquet"),
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox"


@pytest.fixture
def followers(spark, small_county, layouts):
    expected_taxes_df = materialize(
        get_expected_taxes(load_net_taxes(spark, small_county))
    )
    job_factories = [
        follow_roll,
        partial(follow_extract, layouts=layouts),
        follow_fetch_state,
        follow_health,
        partial(follow_discrepancies, expected=expected_taxes_df),
        follow_bursts,
    ]
    return dict(zip(STREAMED_TABLES, job_factories))


def with_failure_after_write(job):
    def write_then_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise ConnectionError

    return job._replace(store=write_then_fail)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_reference_after_out_of_order_files_and_crash(
    spark, small_county, followers, inbox, tmp_path, name
):
    table_name = STREAMED_TABLES[name]
    source_df = read_table(spark, small_county, table_name)
    arrow_table = source_df.toArrow()
    indices = random.Random(10).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    batches = [
        indices[0::3],
        indices[1::3],
        indices[2::3] + (indices[:90] if table_name == "bill_pages" else []),
    ]
    for batch_id, row_indices in enumerate(batches):
        WRITERS[table_name](
            spark.createDataFrame(arrow_table.take(row_indices), source_df.schema)
        ).save(f"{inbox}/{batch_id}")
        job = followers[name](spark, inbox, f"{tmp_path}/output")
        if batch_id == 1:
            with pytest.raises(StreamingQueryException):
                with_failure_after_write(job).catch_up()
        else:
            job.catch_up()
    assert_same_rows(job.result(), run_sql(small_county, build_definition_sql(name)))


def test_late_success_is_ordered_among_failures_by_event_time(spark, inbox, tmp_path):
    job = follow_fetch_state(spark, inbox, f"{tmp_path}/output")
    batches = [
        (
            [
                ("A", 1, 0, "1.00"),
                ("A", 1, 10, None),
                ("A", 1, 30, None),
                ("A", 1, 40, None),
            ],
            (4, "1.00", 3),
        ),
        ([("A", 2, 20, "2.00"), ("A", 2, 5, None)], (6, "2.00", 2)),
        ([("A", 2, 15, "3.00"), ("A", 2, 50, None)], (8, "2.00", 3)),
        ([("A", 3, 50, "4.00")], (9, "4.00", 0)),
    ]
    for batch_id, (fetches, expected_state) in enumerate(batches):
        bill_pages(spark, fetches, first_id=10 * batch_id).write.parquet(
            f"{inbox}/{batch_id}"
        )
        job.catch_up()
        assert job.result().select(
            "fetch_count", "amount", "failures_since"
        ).collect() == [expected_state]


def test_late_fetch_merges_two_bursts(spark, inbox, tmp_path):
    job = follow_bursts(spark, inbox, f"{tmp_path}/output")
    batches = [([0, 1, 21, 22, 32.1], [(0, 1, 2), (21, 22, 2)]), ([11], [(0, 22, 5)])]
    for batch_id, (minutes, bursts) in enumerate(batches):
        bill_pages(
            spark, [("A", 1, minute, None) for minute in minutes], 10 * batch_id
        ).write.parquet(f"{inbox}/{batch_id}")
        job.catch_up()
        expected = [
            ("A", *(CRAWL_START + timedelta(minutes=minute) for minute in bounds), n, n)
            for *bounds, n in bursts
        ]
        assert_same_rows(job.result(), expected)


def test_burst_spans_date_boundaries(spark, inbox, tmp_path):
    job = follow_bursts(spark, inbox, f"{tmp_path}/output")
    bill_pages(
        spark, [("A", 1, minute, "1.00") for minute in range(0, 3001, 10)]
    ).write.parquet(f"{inbox}/polled")
    job.catch_up()
    assert job.result().collect() == [
        ("A", CRAWL_START, CRAWL_START + timedelta(minutes=3000), 301, 0)
    ]


def test_reads_per_batch_stay_bounded_as_log_grows(
    spark, table, inbox, tmp_path, monkeypatch
):
    expected_taxes_df = table(
        [("A", Decimal(5))], "parcel_no string, treasurer_tax decimal(18,4)"
    )
    job_factories = [
        follow_fetch_state,
        follow_health,
        partial(follow_discrepancies, expected=expected_taxes_df),
        follow_bursts,
    ]
    reads, original_read = [], PartitionedTable.read

    def read_and_record(self, partitions=None, before=None):
        df = original_read(self, partitions, before)
        reads.extend(
            (before, pq.read_metadata(file).num_rows) for file in df.inputFiles()
        )
        return df

    def run_job(index):
        job = job_factories[index](spark, inbox, f"{tmp_path}/{index}")
        for day in range(50):
            fetches = [
                (parcel, 1, 1440 * day + minute, "1.00" if minute == 3 else None)
                for parcel in "AB"
                for minute in range(5)
            ]
            batch_df = bill_pages(
                spark,
                [*fetches, ("A", 1, 1440 * (day - 5) + 100, None)],
                first_id=day << 19,
            )
            job.store(
                parse_fetch_outcomes(batch_df)
                .withColumn("failed_count", F.lit(0))
                .select(job.changes.columns),
                day,
            )

    monkeypatch.setattr(PartitionedTable, "read", read_and_record)
    with ThreadPoolExecutor() as pool:
        list(pool.map(run_job, range(len(job_factories))))
    early_reads, late_reads = (
        [row_count for day in days for row_count in group_by_key(reads)[day]]
        for days in (range(14, 28), range(35, 49))
    )
    assert 0 < len(late_reads) <= len(early_reads) and sum(late_reads) <= sum(
        early_reads
    )


def test_roll_stream_reads_exported_folder(spark, small_county, tmp_path):
    Delivery(spark, str(tmp_path)).write(
        "assessor_roll", read_table(spark, small_county, "assessor_roll")
    )
    job = follow_roll(spark, f"{tmp_path}/assessor", f"{tmp_path}/output")
    job.catch_up()
    assert_same_rows(
        job.result(), run_sql(small_county, build_definition_sql("stream_roll_ingest"))
    )


def test_raw_roll_files_are_applied_in_arrival_order(spark, inbox, tmp_path):
    job = follow_roll(spark, inbox, f"{tmp_path}/output")
    for name, owners, columns in [
        ("b", "WX", ROLL_COLUMNS),
        ("a", "ZY", [x.upper() for x in reversed(ROLL_COLUMNS)]),
    ]:
        roll_df = make_raw_roll(
            spark,
            (
                {**split_parcel_number("12345678"), "owners_name": owner}
                for owner in owners
            ),
        )
        csv_writer(roll_df.coalesce(1).select(columns)).save(f"{inbox}/{name}")
        job.catch_up()
    assert job.result().select("owners_name", "version_count").collect() == [("Y", 4)]


def test_roll_stream_fails_on_missing_column(spark, small_county, inbox, tmp_path):
    csv_writer(read_table(spark, small_county, "assessor_roll").drop("situs_zip")).save(
        f"{inbox}/short"
    )
    with pytest.raises(StreamingQueryException):
        follow_roll(spark, inbox, f"{tmp_path}/output").catch_up()
