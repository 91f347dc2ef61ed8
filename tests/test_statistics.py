"""Tests for sigma clipping and the two-factor additive model, checked against NumPy on the full dataset."""

import random

import numpy as np
import pytest

from levybook.models.effects import location_and_use_effects
from levybook.operators.additive import fit_additive_effects
from levybook.operators.clipping import sigma_clip
from levybook.reports.spread import clipped_tax_per_acre
from tests.helpers import assert_same_rows, run_reference_query, group_by_key


def expected_clipped_stats(values: list[float]) -> tuple[int, int, int, float, float]:
    """Return the input count, the number of clipping passes, and the count, mean and maximum of the inliers."""
    inliers, passes = np.array(values), 0
    while (
        len(set(inliers)) > 1
        and (
            is_outlier := abs(inliers - inliers.mean())
            > 3 * inliers.std() * (1 + 1e-12)
        ).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(values),
        passes,
        len(inliers),
        float(inliers.mean()),
        float(inliers.max()),
    )


def fit_least_squares(rows: list[tuple]) -> dict[tuple, float]:
    """Fit (first factor, second factor, y) rows by least squares and return the fitted y for each pair of levels."""
    levels = list({(factor, row[factor]) for row in rows for factor in (0, 1)})
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows], float
    )
    fitted = (
        design
        @ np.linalg.lstsq(design, np.array([row[2] for row in rows]), rcond=None)[0]
    )
    return {row[:2]: y for row, y in zip(rows, fitted.tolist())}


def test_sigma_clip_handles_long_tails_and_boundary_values(table):
    rng = random.Random(7)
    groups = {
        "long tail": [rng.lognormvariate(0, 1) for _ in range(160)],
        None: [*(rng.gauss(0, 1) for _ in range(80)), -50.0, 900.0],
        "equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [7.0],
        "exactly three deviations": [0.0] * 9 + [10.0],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = sigma_clip(table(rows, "key string, x double"), ["key"], "x")
    assert_same_rows(
        result_df,
        [(key, *expected_clipped_stats(values)) for key, values in groups.items()],
    )


def test_clipped_tax_per_acre(spark, any_county):
    values_by_zip = group_by_key(
        (row["situs_zip"], row["tax_per_acre"])
        for row in run_reference_query(any_county, "taxed_rows")
    )
    result_df = clipped_tax_per_acre(spark, any_county)
    stats_df = result_df.select(
        "situs_zip", "row_count", "passes", "kept_count", "clipped_mean", "highest_kept"
    )
    assert_same_rows(
        stats_df,
        [
            (zip_code, *expected_clipped_stats(values))
            for zip_code, values in values_by_zip.items()
        ],
    )


def test_additive_effects_handle_unbalanced_and_disconnected_cells(table):
    rng = random.Random(8)
    rows = [
        (f"r{rng.randrange(12)}", f"c{rng.randrange(5)}", rng.gauss(8, 2))
        for _ in range(70)
    ]
    rows += [("island", "reef", 1.0), ("island", "shoal", 2.0), ("rock", "alone", -3.0)]
    cells = [
        (*pair, len(y), sum(y) / len(y))
        for pair, y in group_by_key((row[:2], row[2]) for row in rows).items()
    ]
    cells_df = table(cells, "r string, c string, n bigint, y double")
    effects = fit_additive_effects(cells_df, "r", "c", "n", "y").collect()
    assert {
        (x.r, x.c): x.row_effect + x.column_effect for x in effects
    } == pytest.approx(fit_least_squares(rows), abs=1e-8)


def test_location_and_use_effects(spark, any_county):
    taxed = [
        row for row in run_reference_query(any_county, "taxed_rows") if row["tax"] > 0
    ]
    rows = [
        (row["situs_zip"], row["property_use_code_major"], np.log(row["tax_per_acre"]))
        for row in taxed
    ]
    rows = [row for row in rows if None not in row]
    fitted = fit_least_squares(rows)
    observed = group_by_key((row[:2], row[2]) for row in rows)
    result = location_and_use_effects(spark, any_county).collect()
    expected = [
        (*pair, len(y), float(np.exp(np.mean(y))), float(np.exp(fitted[pair])))
        for pair, y in observed.items()
    ]
    assert_same_rows([row[:5] for row in result], expected, tolerance=1e-7)
    assert len({(row.situs_zip, row.zip_effect) for row in result}) == len(
        {row.situs_zip for row in result}
    )
    assert len({(row[1], row.use_effect) for row in result}) == len(
        {row[1] for row in result}
    )
