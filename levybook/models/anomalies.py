"""Anomaly detection for tax bills.

A bill's features are ratios that are largely independent of parcel size, plus value and acreage. Each feature
is standardized by the median and spread of the parcel's use group. The score is the Mahalanobis distance of
these z-scores, so a large lot with a high value is normal, while a large lot with a low value is not.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.operators.keys import join_lookup
from levybook.plans.roll import current_parcels, load_roll, market_value
from levybook.plans.treasurer import load_records
from levybook.reports.levies import compute_full_bills
from levybook.runtime import with_join_hint, materialize, materialize_and_count

FEATURES = {
    "market_value": "ln(1 + value)",
    "acreage": "ln(acres_clean)",
    "building_share": "try_divide(buildings, value)",
    "assessment_ratio": "ln(1 + assessed) - ln(1 + value)",
    "levy_rate": "asinh(double(main_tax)) - asinh(assessed)",
    "district_share": "try_divide(double(district_tax), abs(double(main_tax)) + abs(double(district_tax)))",
    "aid_share": "try_divide(double(state_aid), abs(double(main_tax)) + abs(double(state_aid)))",
}
# Smaller use groups fall back to county-wide statistics.
MIN_GROUP_PARCELS = 30
# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
INTERDECILE_DEVIATIONS = 2.563
# Floor the spread so that a feature that is constant in a group doesn't turn small differences into huge z-scores.
MIN_SPREAD = 0.1
# Z-scores are clipped to this magnitude when estimating correlations, so that outliers don't distort them.
NORMAL_DEVIATIONS = 3
SHRINKAGE = 0.25


def build_bill_features(bills: DataFrame, roll: DataFrame) -> DataFrame:
    """Build features for each parcel with both a bill and a roll row. Unparseable inputs yield null features."""
    parcels = current_parcels(
        roll,
        F.col("property_use_code_major").alias("use_group"),
        "acres_clean",
        market_value().alias("value"),
        number("imp_full_cash_value").alias("buildings"),
        number("lpv_assessed_value").alias("assessed"),
    )
    feature_exprs = (f"{formula} AS {name}" for name, formula in FEATURES.items())
    return parcels.join(bills, "parcel_no").selectExpr(
        "parcel_no", "use_group", "net_tax", *feature_exprs
    )


def score_bills(features: DataFrame) -> DataFrame:
    """Return each parcel's `anomaly_score`, its most extreme feature and that feature's signed z-score.

    A typical bill scores about 2. A missing feature gets a z-score of 0.
    """
    z_scores = materialize(_compute_robust_z_scores(materialize(features)))
    terms = (
        " + ".join(f"{w!r}D * {name}" for w, name in zip(row, FEATURES))
        for row in _compute_whitening_matrix(z_scores)
    )
    candidates = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name, {name} AS deviation)"
        for name in FEATURES
    )
    return z_scores.selectExpr("*", f"greatest({candidates}) AS top").selectExpr(
        "parcel_no",
        "use_group",
        "net_tax",
        f"sqrt({' + '.join(f'pow({term}, 2)' for term in terms)}) AS anomaly_score",
        "top.name AS top_feature",
        "top.deviation AS top_deviation",
    )


def bill_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every billed parcel by how unusual its combination of values, levies, aid and acreage is."""
    return score_bills(
        build_bill_features(
            compute_full_bills(*load_records(spark, tables_dir)),
            load_roll(spark, tables_dir),
        )
    )


def _compute_robust_z_scores(features: DataFrame) -> DataFrame:
    """Replace each feature with its robust z-score, based on the median and interdecile range."""
    deciles = ", ".join(
        f"percentile_approx({name}, array(0.1, 0.5, 0.9), 1000) AS {name}"
        for name in FEATURES
    )
    group_stats = features.rollup("use_group").agg(
        F.expr(f"struct({deciles}) AS norm"),
        F.count("*").alias("parcels"),
        F.grouping("use_group").alias("county"),
    )
    baselines, baseline_count = materialize_and_count(
        group_stats.filter(f"county = 1 OR parcels >= {MIN_GROUP_PARCELS}")
    )
    county_baseline = baselines.filter("county = 1").select("norm").scalar()
    group_baselines = with_join_hint(
        baselines.filter("county = 0").select("use_group", "norm"), baseline_count
    )

    def build_z_score_expr(name: str) -> str:
        spread = f"greatest((norm.{name}[2] - norm.{name}[0]) / {INTERDECILE_DEVIATIONS}, {MIN_SPREAD})"
        return (
            f"coalesce(nanvl(({name} - norm.{name}[1]) / {spread}, NULL), 0) AS {name}"
        )

    return (
        join_lookup(features, group_baselines, ["use_group"])
        .withColumn("norm", F.coalesce("norm", county_baseline))
        .selectExpr(
            "parcel_no", "use_group", "net_tax", *map(build_z_score_expr, FEATURES)
        )
    )


def _compute_whitening_matrix(z_scores: DataFrame) -> list[list[float]]:
    """Compute the matrix that decorrelates the z-scores of normal bills."""
    clipped = [
        f"least(greatest({name}, -{NORMAL_DEVIATIONS}), {NORMAL_DEVIATIONS})"
        for name in FEATURES
    ]
    products = (
        f"coalesce(avg({a} * {b}), 0)"
        for a, b in combinations_with_replacement(clipped, 2)
    )
    upper = np.zeros((len(clipped), len(clipped)))
    upper[np.triu_indices(len(clipped))] = list(z_scores.selectExpr(*products).first())
    moments = (1 - SHRINKAGE) * (upper + np.triu(upper, 1).T) + SHRINKAGE * np.eye(
        len(clipped)
    )
    return np.linalg.inv(np.linalg.cholesky(moments)).tolist()
