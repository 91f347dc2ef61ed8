"""Land use prediction for parcels whose use code is missing or maps to no category."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.models.holdout import role
from levybook.plans.roll import standardize_roll
from levybook.plans.use_codes import UseCodes, load_use_codes, with_categories
from levybook.runtime import materialize, materialize_and_count
from levybook.sources.tables import read_table

log = logging.getLogger(__name__)

NUMERIC_FEATURES = [
    "acres",
    "land_full_cash_value",
    "imp_full_cash_value",
    "number_of_units",
    "land_1st",
    "land_ratio_1st",
    "improvement_1st",
    "land_assessment_percent",
]
DERIVED_FEATURES = [
    "try_divide(imp_full_cash_value, land_full_cash_value)",
    "try_divide(imp_full_cash_value, acres)",
    "try_divide(land_full_cash_value, acres)",
    "double(exemption_code IS NOT NULL)",
    "double(situs_suite IS NOT NULL)",
    "double(situs_street_number IS NOT NULL)",
]
# A sentinel below every valid size and value, so that the tree can split off missing or unparseable inputs.
MISSING_FEATURE_VALUE = -1.0
MAX_FEATURE_VALUE = 1e300
TREE_PARAMS = {"maxDepth": 8, "maxBins": 48, "minInstancesPerNode": 3, "seed": 1}


def build_labelled_rows(raw_roll: DataFrame, use_codes: UseCodes) -> DataFrame:
    """Return each parcel record with its feature array `inputs`, `actual_category` (if any) and `role`."""
    rows = with_categories(standardize_roll(raw_roll), "property_use_code", use_codes)
    features = ", ".join(
        f"least(greatest({x}, {MISSING_FEATURE_VALUE}), {MAX_FEATURE_VALUE})"
        for x in NUMERIC_FEATURES + DERIVED_FEATURES
    )
    return (
        rows.withColumns({name: number(name) for name in NUMERIC_FEATURES})
        .selectExpr(
            "row_id",
            "major_category AS actual_category",
            f"array({features}) AS inputs",
        )
        .withColumn("role", role("actual_category"))
    )


def predict_categories(raw_roll: DataFrame, use_codes: UseCodes) -> DataFrame:
    """Fit a decision tree on the training rows and add `predicted_category` to every row."""
    is_train = F.col("role") == "train"
    rows, train_count = materialize_and_count(
        build_labelled_rows(raw_roll, use_codes), is_train
    )
    if not train_count:
        return rows.selectExpr(
            "row_id", "role", "actual_category", "string(NULL) AS predicted_category"
        )
    categories = F.lit(sorted({entry.label for entry in use_codes.major}))
    encoded = rows.withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": F.array_position(categories, F.col("actual_category")) - 1,
        }
    )
    model = DecisionTreeClassifier(**TREE_PARAMS).fit(encoded.filter(is_train))
    predicted_category = F.get(categories, F.col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return model.transform(encoded).select(
        "row_id", "role", "actual_category", predicted_category
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test set, or None if the set is empty."""
    return (
        predictions.filter("role = 'test'")
        .selectExpr("avg(int(predicted_category = actual_category))")
        .first()[0]
    )


def use_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on size, values and legal class, and predict the major category of every parcel record."""
    raw_roll = read_table(spark, tables_dir, "assessor_roll")
    predictions = materialize(
        predict_categories(raw_roll, load_use_codes(spark, tables_dir))
    )
    log.info(
        "use category model: accuracy on the test rows is %s",
        held_out_accuracy(predictions),
    )
    return predictions
