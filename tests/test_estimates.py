"""Test sketch estimates and samples against exact counts of the same rows."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from levybook.audits.coverage import approx_dominant_keys, find_skewed_keys
from levybook.audits.pages import draw_stratified_sample, rescrape_audit_sample
from levybook.reports.owners import (
    approx_distinct_owners,
    estimate_owner_counts,
    build_owner_sketches,
)
from levybook.reports.spread import (
    LEGEND_PERCENTS,
    approx_tax_per_acre_quantiles,
    estimate_legend_breaks,
)
from levybook.sources.tables import read_table, table_path
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    group_by_key,
    run_sql,
    normalize_text,
)


def assert_ranks_within_one_percent(breaks, values_by_zip: dict) -> None:
    groups = {
        ("zip", zip_code): np.array(values)
        for zip_code, values in values_by_zip.items()
    }
    groups["all", None] = np.concatenate(list(groups.values()))
    estimates = group_by_key(
        ((row.level, row.situs_zip), row) for row in breaks.orderBy("percent").collect()
    )
    assert estimates.keys() == groups.keys()
    for group, rows in estimates.items():
        values = groups[group]
        assert tuple(row.percent for row in rows) == LEGEND_PERCENTS
        bin_edges = [values.min(), *(row.tax_per_acre for row in rows), values.max()]
        assert bin_edges == sorted(bin_edges)
        for row in rows:
            assert row.row_count == len(values)
            assert (values <= row.tax_per_acre).sum() >= (row.percent - 1) / 100 * len(
                values
            ) - 1
            assert (values < row.tax_per_acre).sum() <= (row.percent + 1) / 100 * len(
                values
            ) + 1


def assert_dominant_keys_found(actual, keys_by_kind: dict) -> None:
    rows_by_kind = group_by_key((row.kind, row) for row in actual.collect())
    for kind, keys in keys_by_kind.items():
        counts = Counter(key for key in keys if key is not None)
        total, rows = counts.total(), rows_by_kind.get(kind, [])
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
            row.key_text for row in rows
        }
        for row in rows:
            assert row.total_count == total and counts[row.key_text] >= 0.005 * total
            assert abs(row.estimated_count - counts[row.key_text]) <= 0.005 * total


def test_legend_breaks(spark, any_county):
    values_by_zip = group_by_key(
        (row["situs_zip"], row["tax_per_acre"])
        for row in run_reference_query(any_county, "taxed_rows")
    )
    assert_ranks_within_one_percent(
        approx_tax_per_acre_quantiles(spark, any_county), values_by_zip
    )


def test_legend_breaks_beyond_sketch_capacity(spark):
    taxed = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, 'a') AS situs_zip", "exp(randn(1)) AS tax_per_acre"
    )
    assert_ranks_within_one_percent(
        estimate_legend_breaks(taxed), group_by_key(taxed.collect())
    )


def test_distinct_owners(spark, any_county):
    names_by_group = group_by_key(
        (group, normalize_text(row["owners_name"]))
        for row in run_reference_query(any_county, "assessor_roll_ingest")
        for group in [
            ("zip", row["situs_zip"]),
            ("use", row["property_use_code_major"]),
            ("all", None),
        ]
    )
    rows = approx_distinct_owners(spark, any_county).collect()
    assert Counter((row.level, row.group_key) for row in rows) == Counter(
        names_by_group.keys()
    )
    for level, key, row_count, estimate in rows:
        exact_count = len(set(names_by_group[level, key]) - {None})
        assert row_count == len(names_by_group[level, key]) and abs(
            estimate - exact_count
        ) <= max(0.05 * exact_count, 2)
        assert exact_count or estimate == 0


def test_merged_sketches_count_overlapping_owners_once(spark):
    def build_delivery_sketches(start_id: int):
        columns = [
            "string(id % 7) AS situs_zip",
            "'01' AS property_use_code_major",
            "string(id) AS owners_name",
        ]
        return build_owner_sketches(
            spark.range(start_id, start_id + 100_000).selectExpr(*columns)
        )

    county_total = (
        estimate_owner_counts(
            build_delivery_sketches(0).union(build_delivery_sketches(50_000))
        )
        .filter("level = 'all'")
        .first()
    )
    assert county_total.row_count == 200_000 and math.isclose(
        county_total.owner_estimate, 150_000, rel_tol=0.05
    )


def test_dominant_keys(spark, any_county):
    def read_column(table_name: str, column: str) -> list:
        return pq.read_table(table_path(any_county, table_name), columns=[column])[
            column
        ].to_pylist()

    keys_by_kind = {
        "treasurer_parcel": [
            row["record"][:8]
            for row in run_reference_query(any_county, "treasurer_record_split")
        ],
        "fetched_parcel": read_column("bill_pages", "parcel_no"),
        "owner": read_column("assessor_roll", "owners_name"),
        "zip": read_column("assessor_roll", "situs_zip"),
    }
    assert_dominant_keys_found(approx_dominant_keys(spark, any_county), keys_by_kind)


def test_dominant_keys_beyond_sketch_capacity(spark):
    case_sql = "CASE WHEN id % 100 = 1 THEN 'just enough' WHEN id % 250 = 2 THEN 'too few' WHEN id % 3 = 0 THEN 'third'"
    keys = spark.range(100_000).selectExpr(f"{case_sql} ELSE string(id) END AS key")
    assert_dominant_keys_found(
        find_skewed_keys({"any": keys}), {"any": keys.toArrow()["key"].to_pylist()}
    )


def test_audit_sample_has_exact_size_and_is_unbiased(spark, any_county):
    sql = r"""
        SELECT DISTINCT situs_zip, parcel_no FROM scraped_taxes
        WHERE parcel_no IS NOT NULL AND regexp_full_match(tax_2023, '[0-9]+(\.[0-9]+)?') ORDER BY parcel_no"""
    parcels_by_zip = group_by_key(
        row.values() for row in run_sql(any_county, sql).to_pylist()
    )
    sample = rescrape_audit_sample(spark, any_county).collect()
    sample_sizes = {
        zip_code: math.ceil(len(parcels) / 50)
        for zip_code, parcels in parcels_by_zip.items()
    }
    assert Counter(row.situs_zip for row in set(sample)) == sample_sizes and len(
        set(sample)
    ) == len(sample)
    for row in sample:
        population = len(parcels_by_zip[row.situs_zip])
        assert row[2:] == (
            population,
            sample_sizes[row.situs_zip],
            population / sample_sizes[row.situs_zip],
        )
    positions = [
        (parcels_by_zip[row.situs_zip].index(row.parcel_no) + 0.5) / row.population
        for row in sample
    ]
    assert abs(np.mean(positions) - 0.5) <= 1.2 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, county):
    scraped = read_table(spark, county, "scraped_taxes")
    sample = draw_stratified_sample(scraped).collect()
    assert_same_rows(
        draw_stratified_sample(
            scraped.union(scraped.sample(0.5, seed=1)).repartition(5)
        ),
        sample,
    )
    assert set(draw_stratified_sample(scraped, seed=1).collect()) != set(sample)
