"""End-to-end pipeline tests from raw files, covering full and resumed runs through the library and the CLI."""

from pathlib import Path

import pyarrow as pa
import pytest

from levybook.catalog import QUERIES
from levybook.cli import main
from levybook.definitions import build_definition_sql
from levybook.functions.text import nullify_empty_strings
from levybook.plans.full_run import (
    STAGES,
    RunOutput,
    parcel_tax_full_run,
    read_final_table,
    run_pipeline,
)
from levybook.plans.pages import RECHECK_CRAWL, make_log_lookup
from levybook.plans.scrape import restore_scrape_folder
from levybook.sources.deliveries import Delivery
from levybook.sources.files import read_csv
from levybook.sources.tables import SCHEMAS, read_table
from tests.builders import bill_pages, make_raw_roll
from tests.helpers import assert_same_rows, run_reference_query, run_sql


def expected_final_table(tables_dir: str) -> pa.Table:
    """Compute the final table from its SQL definition, appending the pending ZIPs to the previous crawl."""
    pending_zips_sql = build_definition_sql("tax_scrape_pending_zips")
    all_scraped_taxes = run_sql(
        tables_dir,
        f"FROM scraped_taxes UNION ALL SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM ({pending_zips_sql})",
    )
    return run_sql(
        tables_dir,
        build_definition_sql("parcel_tax_categorize"),
        scraped_taxes=all_scraped_taxes,
    )


@pytest.fixture(scope="module")
def source(spark, small_county, tmp_path_factory):
    source_dir = str(tmp_path_factory.mktemp("source"))
    Delivery(spark, source_dir).fill(small_county)
    return source_dir


@pytest.fixture
def output(spark, small_county, tmp_path):
    restore_scrape_folder(spark, small_county, f"{tmp_path}/output/scrape")
    return f"{tmp_path}/output"


def get_finished_stage_ids(spark, output) -> dict[str, str]:
    """Return the run ID of each finished stage. The ID changes every time the stage runs."""
    stage_metadata = {name: RunOutput(spark, output).receipt(name) for name in STAGES}
    return {
        name: metadata["id"] for name, metadata in stage_metadata.items() if metadata
    }


def test_full_run_matches_reference_sql(spark, any_county):
    actual = parcel_tax_full_run(spark, any_county).toArrow()
    expected = expected_final_table(any_county)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_resumed_run_skips_finished_stages(spark, small_county, source, output):
    previous_ids = {}
    for stage in STAGES:
        row_counts = run_pipeline(spark, source, output, until=stage)
        current_ids = get_finished_stage_ids(spark, output)
        assert current_ids == {**previous_ids, stage: current_ids[stage]}
        previous_ids = current_ids
    assert (
        run_pipeline(spark, source, output) == row_counts
        and get_finished_stage_ids(spark, output) == previous_ids
    )
    expected = expected_final_table(small_county)
    assert row_counts["roll"] == len(
        run_reference_query(small_county, "assessor_roll_ingest")
    )
    assert row_counts["categorize"] == expected.num_rows
    assert_same_rows(read_final_table(spark, output), expected)

    run_pipeline(spark, source, output, redo=["layer"])
    assert {
        name
        for name, _ in get_finished_stage_ids(spark, output).items()
        - previous_ids.items()
    } == {"layer", "categorize"}


def test_resumed_run_reruns_failed_stage(spark, small_county, source, output):
    log_lookup = make_log_lookup(read_table(spark, small_county, "bill_pages"))

    def fail_on_recheck(parcels_df, crawl_round):
        if crawl_round == RECHECK_CRAWL:
            raise ConnectionError
        return log_lookup(parcels_df, crawl_round)

    with pytest.raises(ConnectionError):
        run_pipeline(spark, source, output, amounts=fail_on_recheck)
    assert STAGES.keys() - get_finished_stage_ids(spark, output).keys() == {
        "validate",
        "categorize",
    }
    with pytest.raises(ValueError, match="no finished run"):
        read_final_table(spark, output)
    run_pipeline(spark, source, output)
    assert_same_rows(
        read_final_table(spark, output), expected_final_table(small_county)
    )


def test_single_file_flag_reruns_only_final_stage_of_finished_run(
    spark, source, output, many_tasks
):
    run_pipeline(spark, source, output)
    previous_ids = get_finished_stage_ids(spark, output)
    stage_dir = Path(output, "categorize")
    assert len(list(stage_dir.glob("*.csv"))) > 1
    main(["run", source, output, "--single-file"])
    assert len(list(stage_dir.glob("*.csv"))) == 1
    assert {
        name
        for name, _ in get_finished_stage_ids(spark, output).items()
        - previous_ids.items()
    } == {"categorize"}


def test_new_parcel_in_finished_zip_is_logged_and_added_on_request(
    spark, tmp_path, caplog
):
    source = f"{tmp_path}/source"
    output = f"{tmp_path}/output"
    pages_df = bill_pages(
        spark, [("00000001", 1, 0, "1.00"), ("00000002", 1, 0, "2.00")]
    )
    Delivery(spark, source).write("bill_pages", pages_df)
    for parcel_count in (1, 2):
        Delivery(spark, source).write(
            "assessor_roll",
            make_raw_roll(spark, [{"situs_zip": "11111"}] * parcel_count),
        )
        assert (
            run_pipeline(spark, source, output, until="consolidate", redo=["roll"])[
                "consolidate"
            ]
            == 1
        )
    assert "1 rows of the roll are in finished ZIPs but not scraped" in caplog.text
    main(["run", source, output, "--until", "consolidate", "--add-missed"])
    assert_same_rows(
        RunOutput(spark, output).read_parquet("consolidate").select("tax_2023"),
        [("1.00",), ("2.00",)],
    )


def test_rejects_unknown_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown stages"):
        run_pipeline(spark, str(tmp_path), str(tmp_path), redo=["polish"])


def test_cli_rescrapes_specified_zips(spark, small_county, source, tmp_path, capsys):
    main(["run", source, str(tmp_path), "--until", "consolidate"])
    previous_ids = get_finished_stage_ids(spark, str(tmp_path))
    capsys.readouterr()
    main(
        [
            "run",
            source,
            str(tmp_path),
            "--until",
            "consolidate",
            "--rescrape",
            "N/A",
            "None",
        ]
    )
    roll = run_reference_query(small_county, "assessor_roll_ingest")
    missing_zip_count = sum(row["situs_zip"] in ("N/A", None) for row in roll)
    printed_counts = {
        stage: int(count)
        for stage, count, _ in map(str.split, capsys.readouterr().out.splitlines())
    }
    assert missing_zip_count and printed_counts == {
        "roll": len(roll),
        "scrape": missing_zip_count,
        "consolidate": len(roll),
    }
    assert {
        name
        for name, _ in get_finished_stage_ids(spark, str(tmp_path)).items()
        & previous_ids.items()
    } == {"roll"}


def test_cli_lists_queries_and_writes_results_to_csv(
    spark, small_county, tmp_path, capsys
):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        [
            "query",
            "unambiguous_parcel_tracts",
            small_county,
            "--csv",
            str(tmp_path),
            "--single-file",
        ]
    )
    (csv_path,) = tmp_path.glob("*.csv")
    expected = run_reference_query(small_county, "unambiguous_parcel_tracts")
    assert_same_rows(read_csv(spark, str(csv_path)), [row.values() for row in expected])


def test_cli_archive_round_trips_source_tables(
    spark, small_county, source, output, tmp_path
):
    main(["archive", source, output, f"{tmp_path}/tables"])
    for name in SCHEMAS:
        archived_df, original_df = (
            read_table(spark, tables_dir, name)
            for tables_dir in (f"{tmp_path}/tables", small_county)
        )
        assert_same_rows(
            *(
                nullify_empty_strings(df).drop("line_id")
                for df in (archived_df, original_df)
            )
        )


def test_cli_export_does_not_overwrite_raw_files(spark, small_county, source):
    with pytest.raises(FileExistsError):
        main(["export", small_county, source])


def test_cli_follow_streams_input_directory(spark, source, tmp_path, capsys):
    main(["follow", "extract", f"{source}/treasurer", str(tmp_path), source])
    assert "gross_tax" in capsys.readouterr().out and list(
        tmp_path.glob("totals/batch-0-*/*/*.parquet")
    )
