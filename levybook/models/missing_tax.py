"""Tax imputation for parcels whose amount could not be scraped.

A bill is an assessed value times a rate that depends on the tax area and, through state aid, on the legal
class. The model estimates that rate as the median over the training parcels, which is robust to the card fees and
half-year amounts among the scraped values. Segments with too few parcels fall back to their parent segment.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.models.holdout import role
from levybook.operators.keys import join_lookup
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.roll import current_parcels, load_roll, market_value
from levybook.runtime import with_join_hint, materialize, materialize_and_count
from levybook.sources.tables import read_table

log = logging.getLogger(__name__)

# Ordered from coarsest to finest. `basis` identifies which of the roll's values was usable.
SEGMENT_COLUMNS = ["basis", "tax_area_code", "land_1st"]
NO_BASIS = "none"
MIN_SEGMENT_PARCELS = 3
# Medians are computed from a log-scale histogram, whose size doesn't grow with the number of parcels.
BINS_PER_LOG_UNIT = 1000
MAX_LOG_TAX = 700


def build_labelled_parcels(roll: DataFrame, scraped_taxes: DataFrame) -> DataFrame:
    """Return each parcel with its segment columns, `value`, `actual_tax` (if known and positive) and `role`."""
    parcels = current_parcels(
        roll, "row_id", *SEGMENT_COLUMNS[1:], _first_valid_value().alias("best")
    ).select("*", "best.*")
    taxes = (
        parcel_taxes(scraped_taxes)
        .filter("tax > 0")
        .withColumnRenamed("tax", "actual_tax")
    )
    return (
        parcels.drop("best")
        .join(taxes, "parcel_no", "left")
        .withColumn("role", role("actual_tax"))
    )


def fit_segment_rates(train: DataFrame) -> DataFrame:
    """Compute the median `log_rate` of each segment. `depth` is the number of segment columns that define it.

    The basis 'none' uses a value of 1, so its rate is the median tax of all parcels.
    """
    value_rates = train.filter(F.col("basis") != NO_BASIS).selectExpr(
        *SEGMENT_COLUMNS, "ln(actual_tax) - ln(value) AS log_rate"
    )
    fallback_rates = train.selectExpr(
        f"'{NO_BASIS}'", *SEGMENT_COLUMNS[1:], "ln(actual_tax)"
    )
    binned = value_rates.union(fallback_rates).withColumn(
        "bin", F.rint(F.col("log_rate") * BINS_PER_LOG_UNIT)
    )
    grouping_sets = [
        ["bin", *SEGMENT_COLUMNS[:depth]]
        for depth in range(1, len(SEGMENT_COLUMNS) + 1)
    ]
    histogram = binned.groupingSets(grouping_sets, "bin", *SEGMENT_COLUMNS).agg(
        F.count("*").alias("n"),
        (len(SEGMENT_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
    )
    window = Window.partitionBy("depth", *SEGMENT_COLUMNS)
    return (
        histogram.withColumns(
            {
                "below": F.sum("n").over(window.orderBy("bin")),
                "all": F.sum("n").over(window),
            }
        )
        .filter(f"2 * below >= `all` AND (`all` >= {MIN_SEGMENT_PARCELS} OR depth = 1)")
        .groupBy("depth", *SEGMENT_COLUMNS)
        .agg((F.min("bin") / BINS_PER_LOG_UNIT).alias("log_rate"))
    )


def predict_taxes(parcels: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `predicted_tax` from the most specific segment with a rate; null only if no rates were fitted."""
    rates, rate_count = materialize_and_count(rates)
    fallback = rates.filter(f"depth = 1 AND basis = '{NO_BASIS}'").first()
    if fallback is None:
        return parcels.withColumn("predicted_tax", F.lit(None).cast("double"))
    depths = range(len(SEGMENT_COLUMNS), 0, -1)
    joined = parcels
    for depth in depths:
        depth_rates = rates.filter(f"depth = {depth}").selectExpr(
            *SEGMENT_COLUMNS[:depth], f"log_rate AS rate_{depth}"
        )
        joined = join_lookup(
            joined, with_join_hint(depth_rates, rate_count), SEGMENT_COLUMNS[:depth]
        )
    log_tax = F.ln("value") + F.coalesce(*(f"rate_{depth}" for depth in depths))
    estimate = F.exp(
        F.least(F.coalesce(log_tax, F.lit(fallback.log_rate)), F.lit(MAX_LOG_TAX))
    )
    return joined.select(*parcels.columns, estimate.alias("predicted_tax"))


def held_out_error(predictions: DataFrame) -> float | None:
    """Return the median relative error on the test set (within 0.01% rank error), or None if the set is empty."""
    errors = predictions.filter("role = 'test'").selectExpr(
        "abs(predicted_tax - actual_tax) / actual_tax AS error"
    )
    return errors.agg(F.percentile_approx("error", 0.5)).first()[0]


def missing_tax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit tax rates on the assessor's values and predict the tax for every parcel."""
    scraped_taxes = read_table(spark, tables_dir, "scraped_taxes")
    parcels = materialize(
        build_labelled_parcels(load_roll(spark, tables_dir), scraped_taxes)
    )
    predictions = predict_taxes(
        parcels, fit_segment_rates(parcels.filter("role = 'train'"))
    )
    log.info(
        "tax model: median relative error on the test parcels is %s",
        held_out_error(predictions),
    )
    return predictions.select("parcel_no", "role", "actual_tax", "predicted_tax")


def _first_valid_value() -> Column:
    """Return the first parseable, positive roll value as a struct of `basis` and `value`."""
    candidates = {
        "limited": number("lpv_assessed_value"),
        "assessed": number("land_assessed_value") + number("imp_assessed_value"),
        "market": market_value(),
        NO_BASIS: F.lit(1.0),
    }
    valid_values = (
        F.when(value > 0, F.struct(F.lit(basis).alias("basis"), value.alias("value")))
        for basis, value in candidates.items()
    )
    return F.coalesce(*valid_values)
