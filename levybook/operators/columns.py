"""Add expensive columns without re-evaluating them in downstream filters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown moves a filter below `withColumns` by inlining the column's expression at every reference,
    so a regex would be evaluated several times per row. Wrapping the columns in a generator blocks that pushdown.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
