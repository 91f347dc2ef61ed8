"""Decomposition of tax per acre into location and land use effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.additive import fit_additive_effects
from levybook.plans.consolidate import load_taxed_rows


def fit_zip_and_use_effects(taxed_rows: DataFrame) -> DataFrame:
    """Fit ln(tax per acre) = `zip_effect` + `use_effect` by least squares, and compare it with each pair's mean.

    Simple averages confound the two, because dense uses cluster in expensive areas. A difference of 0.7 between two
    effects means about twice the tax per acre, all else being equal.
    """
    factors = ["situs_zip", "property_use_code_major"]
    cells = (
        taxed_rows.filter("tax > 0")
        .dropna(subset=factors)
        .groupBy(*factors)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.ln("tax") - F.ln("acres")).alias("log_yield"),
        )
    )
    return fit_additive_effects(
        cells, *factors, weight="row_count", mean="log_yield"
    ).selectExpr(
        *factors,
        "row_count",
        "exp(log_yield) AS observed_tax_per_acre",
        "exp(row_effect + column_effect) AS fitted_tax_per_acre",
        "row_effect AS zip_effect",
        "column_effect AS use_effect",
    )


def location_and_use_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate the effects of ZIP and use group on tax per acre."""
    return fit_zip_and_use_effects(load_taxed_rows(spark, tables_dir))
