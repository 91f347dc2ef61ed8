"""Map a parcel's four-digit land use code to a detailed (minor) and a broad (major) category."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import whole_number
from levybook.operators.ranges import Range, join_range_labels
from levybook.runtime import collect_bounded
from levybook.sources.tables import read_table

MAX_RANGES = 10_000
NO_MINOR_CATEGORY = "N/A"
# Major categories that are exempt or taxed under different rules, so their tax yield is not meaningful.
NON_PRODUCTIVE = ["Government", "Agricultural"]


class UseCodes(NamedTuple):
    """Code ranges for the minor and major classification schemes, each in match priority order."""

    minor: list[Range]
    major: list[Range]

    @classmethod
    def from_table(cls, use_code_ranges: DataFrame) -> "UseCodes":
        rows = sorted(
            collect_bounded(use_code_ranges, MAX_RANGES, "use code ranges"),
            key=lambda r: r.range_id,
        )
        return cls(
            *(
                [Range(r.code_lo, r.code_hi, r.label) for r in rows if r.scheme == s]
                for s in cls._fields
            )
        )


def with_categories(df: DataFrame, code_column: str, use_codes: UseCodes) -> DataFrame:
    """Add `minor_category` and `major_category` based on a string column of use codes.

    Unparseable or unmatched codes get an 'N/A' minor category and a null major category.
    """
    schemes = {"minor_category": use_codes.minor, "major_category": use_codes.major}
    labelled = join_range_labels(df, whole_number(code_column), schemes)
    return labelled.withColumn(
        "minor_category", F.coalesce("minor_category", F.lit(NO_MINOR_CATEGORY))
    )


def is_productive() -> Column:
    """Check that `major_category` is non-null and not in `NON_PRODUCTIVE`. The result is never null."""
    return F.col("major_category").isin(NON_PRODUCTIVE).eqNullSafe(False)


def load_use_codes(spark: SparkSession, tables_dir: str) -> UseCodes:
    return UseCodes.from_table(read_table(spark, tables_dir, "use_code_ranges"))


def use_code_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign land use categories to every shape in the parcel layer."""
    shapes = read_table(spark, tables_dir, "parcel_layer").select(
        "objectid", "apn", "puc"
    )
    classified = with_categories(shapes, "puc", load_use_codes(spark, tables_dir))
    return classified.withColumn("productive", is_productive())
