"""Tests for job side outputs: logged metrics and data written to storage."""

import logging
import re
from collections import Counter

import pytest

from levybook.audits.roll import find_corrected_fields
from levybook.catalog import QUERIES
from levybook.plans.archive import archive_fetch_log
from levybook.plans.pages import get_latest_amounts, make_log_lookup
from levybook.plans.roll import clean_roll, load_roll
from levybook.plans.scrape import catch_up, restore_scrape_folder
from levybook.sources import filesystem
from levybook.sources.tables import read_table
from tests.builders import split_parcel_number, make_raw_roll
from tests.helpers import assert_same_rows, run_reference_query, run_sql


@pytest.fixture
def reported(spark, small_county, caplog):
    """Return a function that runs a query and finds all regex matches in its log output."""

    def run_and_search_logs(name, pattern):
        with caplog.at_level(logging.INFO, "levybook"):
            QUERIES[name](spark, small_county)
        return re.findall(pattern, "\n".join(caplog.messages))

    return run_and_search_logs


@pytest.mark.parametrize("name", ["tax_scrape_pending_zips", "tax_scrape_catch_up"])
def test_scrapes_log_row_counts_per_zip(reported, small_county, name):
    expected = Counter(
        row["results"] for row in run_reference_query(small_county, name)
    )
    assert (
        {
            zip_code: int(count)
            for zip_code, count in reported(name, r"ZIP '(.*)'\D+(\d+) rows")
        }
        == expected
        != {}
    )


def test_backfill_logs_refetch_row_count(reported, small_county):
    row_count = sum(
        row["row_count"]
        for row in run_reference_query(small_county, "rescrape_worklist")
    )
    assert reported("tax_backfill", r"(\d+) rows needed a new fetch") == [
        str(row_count)
    ]


def test_backfill_logs_unresolved_parcel_count_after_each_crawl(reported, small_county):
    settled_rounds = [
        row["settled_round"]
        for row in run_reference_query(small_county, "backfill_until_settled")
    ]
    expected = [
        (
            str(crawl),
            str(sum(settled is None or settled > crawl for settled in settled_rounds)),
        )
        for crawl in (2, 3)
    ]
    assert (
        reported("backfill_until_settled", r"after crawl (\d+): (\d+) parcels open")
        == expected
    )


@pytest.mark.parametrize("name", ["missing_tax_model", "use_category_model"])
def test_models_log_holdout_metric(reported, name):
    (metric,) = reported(name, r"on the test \w+ is (\S+)")
    assert 0 < float(metric) <= 1


def test_quarantined_roll_rows_retain_all_columns(spark, small_county):
    quarantined = spark.read.parquet(
        *QUERIES["assessor_row_quarantine"](spark, small_county).inputFiles()
    ).collect()
    source_rows = {
        row["row_id"]: row
        for row in run_sql(small_county, "FROM assessor_roll").to_pylist()
    }
    assert quarantined and all(
        source_rows[row.row_id].items() <= row.asDict().items() for row in quarantined
    )


def test_quarantined_records_retain_raw_text(spark, small_county):
    quarantined = spark.read.parquet(
        *QUERIES["treasurer_record_quarantine"](spark, small_county).inputFiles()
    ).collect()
    records = run_reference_query(small_county, "treasurer_record_split")
    raw_texts = {(row["line_id"], row["record_no"]): row["record"] for row in records}
    assert quarantined and all(
        row.record == raw_texts[row.line_id, row.record_no] for row in quarantined
    )


def test_each_correction_is_compared_with_previous_version(spark):
    versions = [
        ("11111111", "A"),
        ("22222222", "A"),
        *zip(["11111111", "22222222"] * 3, "BBACAC"),
        ("33333333", "Z"),
    ]
    roll_df = clean_roll(
        make_raw_roll(
            spark,
            (
                {**split_parcel_number(parcel), "owners_name": owner}
                for parcel, owner in versions
            ),
        )
    )
    expected = [(3, "A", "B"), (4, "A", "B"), (5, "B", "A"), (6, "B", "C")]
    assert_same_rows(
        find_corrected_fields(roll_df).select("row_id", "old_value", "new_value"),
        expected,
    )


def test_interrupted_catch_up_appends_rows_exactly_once(
    spark, county, tmp_path, monkeypatch
):
    folder = restore_scrape_folder(spark, county, str(tmp_path))
    roll_df = load_roll(spark, county)
    lookup_amounts = make_log_lookup(read_table(spark, county, "bill_pages"))
    existing_rows = folder.read().select("parcel_no", "results").collect()
    completed_zips = folder.finished()
    allowed_moves = [filesystem.move] * 2
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(filesystem, "move", lambda *args: allowed_moves.pop()(*args))
        catch_up(roll_df, lookup_amounts, folder)
    assert (
        catch_up(roll_df, lookup_amounts, folder).collect() == []
        and folder.finished() == completed_zips
    )
    new_rows = [
        (row["parcel_no"], row["results"])
        for row in run_reference_query(county, "tax_scrape_catch_up")
    ]
    assert_same_rows(
        folder.read().select("parcel_no", "results"), [*existing_rows, *new_rows]
    )


def test_archive_is_partitioned_by_date_and_preserves_amounts(
    spark, damaged_county, tmp_path
):
    log_df = read_table(spark, damaged_county, "bill_pages")
    archived_df = archive_fetch_log(log_df, str(tmp_path))
    assert (
        len(list(tmp_path.glob("fetch_date=*")))
        == archived_df.select("fetch_date").distinct().count()
        > 1
    )
    assert_same_rows(get_latest_amounts(archived_df, 2), get_latest_amounts(log_df, 2))
