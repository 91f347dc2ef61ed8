"""Tests for each job's business rules, using a few synthetic parcels with results that can be verified by hand."""

from decimal import Decimal

import pytest

from levybook.plans.backfill import backfill, count_unresolved_by_crawl, resolve_parcels
from levybook.plans.categorize import categorize
from levybook.plans.charges import parse_record_charges, net_taxes
from levybook.plans.consolidate import consolidate
from levybook.plans.layer import select_layer_attributes, merge_layer_into_roll
from levybook.plans.pages import make_log_lookup
from levybook.plans.roll import clean_roll
from levybook.plans.validation import (
    classify_dispute_outcomes,
    validate,
    validate_strictly,
)
from levybook.sources.batches import KeyedTable
from tests.builders import (
    bill_pages,
    split_parcel_number,
    make_raw_roll,
    record,
    scraped_taxes,
    make_source_table,
    make_tagged_records,
)
from tests.helpers import assert_same_rows


def scraped(spark, *rows):
    return scraped_taxes(
        spark, [{"parcel_no": parcel_no, "tax_2023": tax} for parcel_no, tax in rows]
    )


def make_parcel_layer(spark, *rows):
    columns = ["objectid", "apn", "puc", "city"]
    return make_source_table(
        spark,
        "parcel_layer",
        [dict(zip(columns, (n, *row))) for n, row in enumerate(rows)],
    )


def test_clean_roll_pads_keys_and_drops_trailer_records_and_retired_parent_parcels(
    spark,
):
    rows = [
        {
            "book": "1",
            "map": "2",
            "item": "3",
            "property_use_code": "7",
            "situs_zip": "111112222",
            "acres": "43560000",
        },
        {
            "record_type": " 100.0 ",
            "book": "1234",
            "item": "1A",
            "property_use_code": "12345",
            "acres": "many",
        },
        {"record_type": "0100", "item": "", "situs_zip": ""},
        *(
            {"record_type": record_type}
            for record_type in ("total", "17784", "100.5", None)
        ),
        *({"property_use_code": missing_code} for missing_code in (None, "")),
    ]
    columns = [
        "parcel_no",
        "property_use_code",
        "property_use_code_major",
        "situs_zip",
        "acres_clean",
    ]
    expected = [
        ("00102003", "0007", "00", "11111", 1.0),
        ("123001A", "1234", "12", None, None),
        (None, "0131", "01", None, None),
    ]
    assert_same_rows(clean_roll(make_raw_roll(spark, rows)).select(columns), expected)


def test_backfill_refetches_only_parcels_without_valid_amount(spark):
    scraped_df = scraped(
        spark,
        ("ok", "8"),
        ("ok", "timed out"),
        (None, "4"),
        (None, "N/A"),
        ("twice", None),
        ("twice", "-3"),
        ("lost", ""),
    )
    pages_df = bill_pages(
        spark,
        [
            ("ok", 2, 0, "1.00"),
            ("twice", 2, 9, "6.00"),
            ("twice", 2, 1, "5.00"),
            ("lost", 2, 0, "7.00"),
            ("lost", 2, 0, None),
        ],
    )
    result_df = backfill(consolidate(scraped_df), make_log_lookup(pages_df)).select(
        "parcel_no", "tax_2023", "tax_per_acre"
    )
    assert_same_rows(
        result_df,
        [
            ("ok", "8", 4.0),
            (None, "4", 2.0),
            *[("twice", "6.00", 3.0)] * 2,
            ("lost", None, None),
        ],
    )


def test_counts_unresolved_parcels_after_each_crawl(spark):
    pages_df = bill_pages(
        spark,
        [
            ("A", 1, 0, "1.00"),
            ("A", 2, 0, None),
            ("B", 5, 0, None),
            ("A", 9, 0, "3.00"),
        ],
    )
    resolved_df = resolve_parcels(scraped(spark, ("A", None), ("B", None)), pages_df)
    assert_same_rows(resolved_df, [("A", "3.00", 9, 2), ("B", None, None, 1)])
    assert count_unresolved_by_crawl(resolved_df, pages_df) == {2: 2, 5: 2, 9: 1}


@pytest.mark.parametrize("recompute_per_acre, per_acre", [(False, 25.0), (True, 55.0)])
def test_validation_replaces_disputed_amounts(
    spark, layouts, tmp_path, recompute_per_acre, per_acre
):
    keys = ["at_limit", "settled_", "stilloff", "no_page_", "zero_tax"]
    lines = [
        record(layouts, "2M", key, county_tax=105, elem_state_aid_amt=5)
        for key in [*keys, "no_distr"]
    ]
    lines += [record(layouts, "2S", key, spec_dist_tax=10) for key in keys]
    totals_df = net_taxes(
        parse_record_charges(make_tagged_records(spark, lines), layouts)
    )
    initial_amounts = {
        "at_limit": "100",
        "settled_": "50",
        "stilloff": "50",
        "no_page_": "50",
        "zero_tax": "0",
        "no_distr": "1",
    }
    pages_df = bill_pages(
        spark,
        [
            ("at_limit", 3, 0, "1.00"),
            ("settled_", 3, 0, "110.00"),
            ("stilloff", 3, 0, "99.99"),
        ],
    )
    taxes_df = consolidate(scraped(spark, *initial_amounts.items()))
    verified_df = validate(
        taxes_df,
        totals_df,
        make_log_lookup(pages_df),
        str(tmp_path),
        recompute_per_acre=recompute_per_acre,
    ).rows
    expected = [
        ("at_limit", "100", "Y"),
        ("settled_", "110.00", "Y"),
        ("stilloff", "99.99", "N"),
        ("no_page_", "50", "N"),
        ("zero_tax", "0", "Y"),
        ("no_distr", "1", "Y"),
    ]
    assert_same_rows(
        verified_df.select("parcel_no", "tax_2023", "treasurer_verified"), expected
    )
    assert verified_df.filter("parcel_no = 'settled_'").first().tax_per_acre == per_acre
    disputes_df = spark.read.parquet(f"{tmp_path}/disputes")
    outcomes = dict(
        classify_dispute_outcomes(disputes_df).select("parcel_no", "outcome").collect()
    )
    assert outcomes == {
        "settled_": "settled",
        "stilloff": "still_off",
        "no_page_": "no_amount",
    }


def test_strict_validation_checks_split_parcels_separately(spark, layouts):
    lines = [
        record(layouts, "2M", "11122333A", county_tax=40, city_tax="garbled"),
        record(layouts, "2M", "11122333B", county_tax=60),
        record(layouts, "2S", "11122333", spec_dist_tax=100),
    ]
    scraped_df = scraped(
        spark, ("11122333a", "40"), ("11122333B", "0"), ("11122333", "100")
    )
    expected = [
        ("11122333a", "40", Decimal(40), "Y"),
        ("11122333B", "0", Decimal(60), "N"),
        ("11122333", "100", None, "U"),
    ]
    assert_same_rows(
        validate_strictly(scraped_df, make_tagged_records(spark, lines), layouts),
        expected,
    )


def test_categorize_prefers_layer_use_code_and_keeps_productive_land(
    spark, table, use_codes
):
    parcel_nos = ["00000001", "00000002", "00000003", "00000004", "00000005"]
    verified_df = table(
        [
            *((n, " 11111", "0850") for n in parcel_nos),
            ("00000001", "99999", "0850"),
            ("unlisted", "11111", "0850"),
        ],
        "parcel_no string, situs_zip string, property_use_code string",
    )
    common_fields = {"situs_city": "OLD", "land_1st": "3", "land_ratio_1st": "10"}
    roll_df = clean_roll(
        make_raw_roll(
            spark, [{**split_parcel_number(n), **common_fields} for n in parcel_nos]
        )
    )
    layer_df = make_parcel_layer(
        spark,
        (parcel_nos[1], "8900", "New"),
        (parcel_nos[2], "9500"),
        (parcel_nos[3], "3900"),
        (parcel_nos[4], "3100", ""),
    )
    tract_rows = [
        (parcel_nos[0], "000100"),
        (parcel_nos[1], "000200"),
        (parcel_nos[1], "000200"),
    ]
    tracts_df = table(tract_rows, "apn string, tractce string")
    result_df = categorize(
        verified_df,
        roll_df,
        select_layer_attributes(layer_df),
        table([["11111 "]], "zip string"),
        tracts_df,
        use_codes,
    )
    expected = [
        (parcel_nos[0], "0850", "3.10", "OLD", "Movable House", "SFR", "000100"),
        (parcel_nos[1], "8900", "3.10", "New", "Changed Use", "Other", None),
        (parcel_nos[4], "3100", "3.10", "OLD", "N/A", "Industrial", None),
    ]
    assert_same_rows(result_df.drop("situs_zip"), expected)


def test_layer_merge_is_idempotent(spark, tmp_path):
    roll_df = clean_roll(
        make_raw_roll(spark, [{"situs_city": "OLD"}, {}, {"item": None}])
    )
    roll_df = roll_df.select(
        "row_id", "parcel_no", "property_use_code", "situs_city", "book"
    )
    roll_table = KeyedTable(spark, str(tmp_path), roll_df.schema.toDDL(), ["row_id"])
    roll_table.upsert(roll_df, 0)
    layer_df = make_parcel_layer(
        spark,
        ("00000001", "0500", "Older"),
        ("00000001", "131", ""),
        (None, "0700", "Nowhere"),
    )
    change_counts = [
        merge_layer_into_roll(roll_table, layer_df)
        .filter("code_changed OR city_changed")
        .count()
        for _ in range(2)
    ]
    assert change_counts == [1, 0]
    expected = [
        (1, "00000001", "131", "OLD", "000"),
        (2, "00000002", "0131", None, "000"),
        (3, None, "0131", None, "000"),
    ]
    assert_same_rows(roll_table.read(), expected)
