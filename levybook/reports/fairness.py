"""Tax fairness reports: assessment uniformity and the shift in tax burden under a land value tax."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import number
from levybook.operators.ordering import exact_quantiles
from levybook.operators.skew import salted_join
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.roll import current_parcels, load_roll, market_value
from levybook.plans.use_codes import (
    UseCodes,
    is_productive,
    load_use_codes,
    with_categories,
)
from levybook.runtime import materialize
from levybook.sources.tables import read_table

HALF_CENT = 0.005


def compute_ratio_study(roll: DataFrame) -> DataFrame:
    """Compute standard ratio study statistics (taxable limited value over market value) per market area.

    `dispersion` is the mean absolute deviation from `median_ratio`, as a percentage of that median; below 15 is
    considered uniform. `price_differential` is the mean ratio divided by the value-weighted mean ratio. Above 1.03,
    low-value parcels are taxed on a larger share of their value than high-value ones.
    """
    area_key = "market_area_code"
    valuations = current_parcels(
        roll,
        area_key,
        number("lpv_amount").alias("limited"),
        market_value().alias("value"),
    )
    ratios = valuations.filter("limited > 0 AND value > 0").selectExpr(
        "* EXCEPT (parcel_no)", "limited / value AS ratio"
    )
    parcels = materialize(ratios)
    medians = exact_quantiles(parcels, [area_key], "ratio", {"median_ratio": 0.5})
    return (
        salted_join(parcels, medians, area_key)
        .groupBy(area_key)
        .agg(
            F.count("*").alias("parcel_count"),
            F.max("median_ratio").alias("median_ratio"),
            F.expr(
                "100 * try_divide(avg(abs(ratio - median_ratio)), max(median_ratio)) AS dispersion"
            ),
            F.expr(
                "try_divide(avg(ratio), sum(limited) / sum(value)) AS price_differential"
            ),
        )
    )


def compute_land_tax_shift(
    roll: DataFrame, scraped: DataFrame, use_codes: UseCodes
) -> DataFrame:
    """Compare current `tax` per major category with `land_tax`, a land value tax that is revenue-neutral per tax area.

    Only productive parcels with a scraped amount and a positive land value are included. `paying_more` counts
    parcels whose bill would rise, and `change_percent` is the percentage change in the category's total.
    """
    area_key = "tax_area_code"
    valuations = current_parcels(
        roll,
        area_key,
        "property_use_code",
        number("land_full_cash_value").alias("land"),
    )
    productive = with_categories(valuations, "property_use_code", use_codes).filter(
        is_productive()
    )
    taxed = productive.join(parcel_taxes(scraped), "parcel_no").filter(
        "land > 0 AND tax IS NOT NULL"
    )
    parcels = materialize(taxed.select(area_key, "major_category", "land", "tax"))
    rates = parcels.groupBy(area_key).agg(F.expr("sum(tax) / sum(land) AS land_rate"))
    return (
        salted_join(parcels, rates, area_key)
        .groupBy("major_category")
        .agg(
            F.count("*").alias("parcel_count"),
            F.expr(f"count_if(land * land_rate > tax + {HALF_CENT}) AS paying_more"),
            F.sum("tax").alias("tax"),
            F.expr("sum(land * land_rate) AS land_tax"),
        )
        .selectExpr("*", "100 * try_divide(land_tax - tax, tax) AS change_percent")
    )


def assessment_uniformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how uniformly parcels in each market area are assessed relative to their market value."""
    return compute_ratio_study(load_roll(spark, tables_dir))


def land_value_tax_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each land use category's tax would change under a revenue-neutral land value tax."""
    scraped = read_table(spark, tables_dir, "scraped_taxes")
    return compute_land_tax_shift(
        load_roll(spark, tables_dir), scraped, load_use_codes(spark, tables_dir)
    )
