"""Tests for the scrape output folder when a crawl is resumed, interrupted or rerun."""

import pytest

from levybook.plans.pages import make_log_lookup
from levybook.plans.roll import clean_roll
from levybook.plans.scrape import rescrape, open_scrape_folder, scrape_pending
from levybook.sources.partitioned import PartitionedFolder
from tests.builders import bill_pages, make_raw_roll, scraped_taxes
from tests.helpers import assert_same_rows

ZIPS = ["11111", "01234", "01234", "01234", " 1234", "N/A", "N/A", "a=b%", None]
PENDING_ZIPS = {"01234", " 1234", "N/A", "a=b%", "None"}


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def roll(spark):
    return clean_roll(
        make_raw_roll(spark, [{"situs_zip": zip_code} for zip_code in ZIPS])
    )


@pytest.fixture
def amounts(spark):
    """Return an amount lookup in which parcel n owes n dollars."""
    return make_log_lookup(
        bill_pages(
            spark, [(f"{n:08}", 1, 0, f"{n}.00") for n in range(1, len(ZIPS) + 1)]
        )
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a scrape folder in which only the partition for ZIP 11111 is complete."""
    scrape_folder = open_scrape_folder(spark, str(tmp_path))
    scrape_folder.fill(
        scraped_taxes(spark, [{"parcel_no": "00000001", "tax_2023": "earlier"}])
    )
    return scrape_folder


def assert_complete(folder):
    scraped = [(zip_code or "None", f"{n}.00") for n, zip_code in enumerate(ZIPS, 1)]
    assert_same_rows(
        folder.read().select("results", "tax_2023"),
        [("11111", "earlier"), *scraped[1:]],
    )
    assert folder.finished() == {"11111", *PENDING_ZIPS}


def test_scrape_writes_only_pending_zips_and_is_idempotent(
    roll, amounts, folder, tmp_path
):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "results=11111").iterdir()
    }
    assert {
        row.results for row in scrape_pending(roll, amounts, folder).collect()
    } == PENDING_ZIPS
    assert scrape_pending(roll, amounts, folder).count() == 0
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "results=11111").iterdir()
    } == original_mtimes
    assert_complete(folder)


def test_partially_written_partition_is_not_marked_complete(
    roll, amounts, folder, monkeypatch
):
    original_fill = PartitionedFolder.fill

    def fail_after_partial_write(self, df):
        original_fill(self, df.filter("parcel_no IN ('00000002', '00000006')"))
        raise SimulatedInterruption

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(PartitionedFolder, "fill", fail_after_partial_write)
        scrape_pending(roll, amounts, folder)
    assert folder.finished() == {"11111"} and folder.read().count() == 1
    scrape_pending(roll, amounts, folder)
    assert_complete(folder)


def test_uncommitted_partition_from_another_job_is_scraped(
    roll, amounts, folder, tmp_path
):
    (tmp_path / "results=01234/_temporary").mkdir(parents=True)
    scrape_pending(roll, amounts, folder)
    assert_complete(folder)


def test_interruption_loses_only_current_batch(roll, amounts, folder):
    requested_batches = []

    def fail_on_second_batch(parcels_df, crawl_round):
        requested_batches.append({row.results for row in parcels_df.collect()})
        if len(requested_batches) == 2:
            raise SimulatedInterruption
        return amounts(parcels_df, crawl_round)

    with pytest.raises(SimulatedInterruption):
        scrape_pending(roll, fail_on_second_batch, folder, wave_rows=3)
    assert requested_batches == [{"01234"}, {"N/A", " 1234"}]
    assert scrape_pending(roll, amounts, folder, wave_rows=3).count() == 5
    assert_complete(folder)


def test_rescrape_overwrites_or_clears_listed_zips(spark, roll, amounts, folder):
    folder.fill(
        scraped_taxes(
            spark,
            [
                {"results": zip_code, "tax_2023": "earlier"}
                for zip_code in ("None", "99999")
            ],
        )
    )
    for _ in range(2):
        rescrape(roll, amounts, folder, [None, "N/A", "99999"])
        expected = [
            ("11111", "earlier"),
            ("N/A", "6.00"),
            ("N/A", "7.00"),
            ("None", "9.00"),
        ]
        assert_same_rows(folder.read().select("results", "tax_2023"), expected)
