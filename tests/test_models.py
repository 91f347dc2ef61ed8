"""Tests for model accuracy on held-out rows and on synthetic parcels with known structure."""

import math
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from levybook.models.anomalies import FEATURES, bill_anomaly_scores, score_bills
from levybook.models.missing_tax import (
    build_labelled_parcels,
    fit_segment_rates,
    missing_tax_model,
    predict_taxes,
)
from levybook.models.tract_clusters import (
    CLUSTER_COUNT,
    cluster_tracts,
    tract_land_use_clusters,
)
from levybook.models.use_category import predict_categories, use_category_model
from levybook.plans.roll import clean_roll
from tests.builders import make_raw_roll, scraped_taxes
from tests.helpers import assert_same_rows, run_reference_query, group_by_key


def expected_split(row_id: int, label) -> str:
    return "score" if label is None else "test" if row_id % 5 == 0 else "train"


def estimated_taxes(spark, assessed_values: list, known_taxes: dict) -> dict:
    """Predict taxes for parcels numbered from 1, given their assessed values and a subset of known tax amounts."""
    roll_df = clean_roll(
        make_raw_roll(
            spark, [{"lpv_assessed_value": value} for value in assessed_values]
        )
    )
    scraped_df = scraped_taxes(
        spark,
        [
            {"parcel_no": f"{parcel_no:08}", "tax_2023": tax}
            for parcel_no, tax in known_taxes.items()
        ],
    )
    parcels_df = build_labelled_parcels(roll_df, scraped_df)
    predictions_df = predict_taxes(
        parcels_df, fit_segment_rates(parcels_df.filter("role = 'train'"))
    )
    return {int(row.parcel_no): row.predicted_tax for row in predictions_df.collect()}


def test_every_parcel_gets_a_finite_tax_estimate(spark, any_county):
    taxes = {
        row["parcel_no"]: row["tax"] or None
        for row in run_reference_query(any_county, "parcel_taxes")
    }
    parcels = [
        (row["parcel_no"], row["row_id"])
        for row in run_reference_query(any_county, "current_parcels")
    ]
    rows = missing_tax_model(spark, any_county).collect()
    expected = [
        (parcel_no, expected_split(row_id, taxes.get(parcel_no)), taxes.get(parcel_no))
        for parcel_no, row_id in parcels
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.predicted_tax < math.inf for row in rows)


def test_tax_estimates_halve_median_baseline_error(spark, county):
    splits = group_by_key(
        (row.role, row) for row in missing_tax_model(spark, county).collect()
    )
    median_tax = median(row.actual_tax for row in splits["train"])
    model_error = median(
        abs(row.predicted_tax / row.actual_tax - 1) for row in splits["test"]
    )
    assert len(splits["test"]) >= 100
    assert (
        model_error
        <= median(abs(median_tax / row.actual_tax - 1) for row in splits["test"]) / 2
    )


@pytest.mark.parametrize("held_out_amount", ["1.00", "99999.00"])
def test_tax_estimates_ignore_held_out_amounts_and_outliers(spark, held_out_amount):
    assessed_values = ["1000", "2000", "3000", "4000", "5000", "6000", "7000", "n/a"]
    known_taxes = {
        1: "100",
        2: "200",
        3: "2.50",
        4: "400",
        5: held_out_amount,
        6: "600",
    }
    expected = {**{parcel_no: 100.0 * parcel_no for parcel_no in range(1, 8)}, 8: 200.0}
    assert estimated_taxes(spark, assessed_values, known_taxes) == pytest.approx(
        expected, rel=1e-3
    )


def test_predictions_are_null_without_training_rows(spark, use_codes):
    assert set(estimated_taxes(spark, ["1000"] * 5, {5: "100"}).values()) == {None}
    predictions_df = predict_categories(
        make_raw_roll(spark, [{"property_use_code": None}] * 3), use_codes
    )
    assert_same_rows(
        predictions_df, [(row_id, "score", None, None) for row_id in (1, 2, 3)]
    )


def test_every_parcel_record_gets_a_category_seen_in_training(
    spark, any_county, use_codes
):
    rows = use_category_model(spark, any_county).collect()
    codes = {
        row["row_id"]: row["property_use_code"] or ""
        for row in run_reference_query(any_county, "standardized_roll")
    }
    assert sorted(row.row_id for row in rows) == sorted(codes)
    assert {row.predicted_category for row in rows} <= {
        row.actual_category for row in rows if row.role == "train"
    }
    for row in rows:
        assert row.role == expected_split(row.row_id, row.actual_category)
        if (code := codes[row.row_id]).isascii() and code.isdigit():
            labels = (
                label
                for low, high, label in use_codes.major
                if low <= int(code) <= high
            )
            assert row.actual_category == next(labels, None)


def test_category_predictions_beat_majority_class_baseline(spark, county):
    splits = group_by_key(
        (row.role, row) for row in use_category_model(spark, county).collect()
    )
    ((majority_class, _),) = Counter(
        row.actual_category for row in splits["train"]
    ).most_common(1)
    accuracy = np.mean(
        [row.predicted_category == row.actual_category for row in splits["test"]]
    )
    assert len(splits["test"]) >= 200
    assert (
        accuracy
        >= np.mean([majority_class == row.actual_category for row in splits["test"]])
        + 0.10
    )


def test_tracts_are_close_to_their_cluster_centroid(spark, any_county):
    tract_by_parcel = {
        row["parcel_no"]: row["tractce"]
        for row in run_reference_query(any_county, "unambiguous_parcel_tracts")
    }
    uses_by_tract = group_by_key(
        (tract_by_parcel[row["apn"]], row["major_category"])
        for row in run_reference_query(any_county, "use_code_classify")
        if None
        not in (row["major_category"], row["apn"], tract_by_parcel.get(row["apn"]))
    )
    categories = sorted(set().union(*uses_by_tract.values()))
    tract_vectors = {
        tract: np.array([uses.count(use) / len(uses) for use in categories])
        for tract, uses in uses_by_tract.items()
    }
    rows = tract_land_use_clusters(spark, any_county).collect()
    vectors_by_cluster = group_by_key(
        (row.cluster, tract_vectors[row.tractce]) for row in rows
    )

    assert_same_rows(
        [row[:2] for row in rows],
        [(tract, len(uses)) for tract, uses in uses_by_tract.items()],
    )
    assert len(vectors_by_cluster) == min(
        CLUSTER_COUNT, len({tuple(vector) for vector in tract_vectors.values()})
    )
    for row in rows:
        centroid = np.mean(vectors_by_cluster[row.cluster], axis=0)
        assert row.distance == pytest.approx(
            np.linalg.norm(tract_vectors[row.tractce] - centroid), abs=1e-9
        )
    assert (
        sum(row.distance**2 for row in rows)
        <= 0.6 * len(tract_vectors) * np.var(list(tract_vectors.values()), axis=0).sum()
    )


@pytest.mark.parametrize("mix_count", [1, 3, 5])
def test_low_cardinality_input_gets_one_cluster_per_distinct_vector(table, mix_count):
    shares = [0.5, 0.5001, 0.0, 1.0, 0.5002][:mix_count]
    rows = [
        (f"{i}-{j}", 1, [share, 1 - share])
        for i, share in enumerate(shares)
        for j in range(4**i)
    ]
    clustered = cluster_tracts(
        table(rows, "tractce string, shape_count bigint, mix array<double>")
    ).collect()
    assert len({(row.tractce[0], row.cluster) for row in clustered}) == mix_count
    assert len({row.cluster for row in clustered}) == mix_count
    assert (
        len(clustered) == len(rows) and max(row.distance for row in clustered) < 1e-12
    )


def test_injected_anomalies_score_highest(table):
    rng = random.Random(7)

    def make_bill(parcel_no: str, use_group: str | None, **overrides: float) -> list:
        size = rng.gauss(0, 1) + (20 if use_group == "farms" else 0)
        defaults = dict.fromkeys(FEATURES, 0.0) | {
            "market_value": size,
            "acreage": size + rng.gauss(0, 0.1),
        }
        return [
            parcel_no,
            use_group,
            1.0,
            *(defaults | {"aid_share": None} | overrides).values(),
        ]

    rows = [
        make_bill(str(n), rng.choice(["houses", "farms", None])) for n in range(600)
    ]
    rows.append(make_bill("odd levy", "houses", levy_rate=-2.0))
    rows.append(
        make_bill("sized like a farm", "houses", market_value=20.0, acreage=20.0)
    )
    rows.append(make_bill("large but cheap", None, market_value=-2.0, acreage=2.0))
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    scores_df = score_bills(
        table(
            rows,
            f"parcel_no string, use_group string, net_tax double, {feature_schema}",
        )
    )
    top_anomalies = {
        row.parcel_no: row for row in scores_df.orderBy(F.desc("anomaly_score")).take(3)
    }
    assert top_anomalies.keys() == {"odd levy", "sized like a farm", "large but cheap"}
    assert (
        top_anomalies["odd levy"].top_feature == "levy_rate"
        and top_anomalies["odd levy"].top_deviation < 0
    )


def test_every_billed_parcel_gets_a_finite_score(spark, any_county):
    bill_rows, roll_rows = (
        run_reference_query(any_county, name)
        for name in ("full_bill_by_parcel", "current_parcels")
    )
    parcels = {row["parcel_no"] for row in bill_rows} & {
        row["parcel_no"] for row in roll_rows
    }
    rows = bill_anomaly_scores(spark, any_county).collect()
    assert sorted(row.parcel_no for row in rows) == sorted(parcels)
    assert all(
        0 <= row.anomaly_score < math.inf and row.top_feature in FEATURES
        for row in rows
    )
