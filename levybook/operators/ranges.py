"""Range join that labels integers from an ordered list of inclusive ranges, using the first match."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.runtime import create_local_df

BIN_COUNT = 256


class Range(NamedTuple):
    low: int
    high: int
    label: str


def join_range_labels(
    df: DataFrame, code: Column, schemes: Mapping[str, Sequence[Range]]
) -> DataFrame:
    """Add one label column per scheme, named after the scheme and null where no range contains `code`.

    The ranges are first split into disjoint intervals, so the join cannot fan out. The intervals are then
    assigned to equal-width bins, which allows a hash join. The broadcast side has at most BIN_COUNT rows
    plus two per range, regardless of range width.
    """
    boundaries = sorted(
        {
            bound
            for ranges in schemes.values()
            for low, high, _ in ranges
            for bound in (low, high + 1)
        }
    )
    bin_width = (boundaries[-1] - boundaries[0]) // BIN_COUNT + 1 if boundaries else 1
    intervals = [
        (
            bin_no,
            low,
            end - 1,
            *(_find_first_label(ranges, low) for ranges in schemes.values()),
        )
        for low, end in pairwise(boundaries)
        for bin_no in range(low // bin_width, (end - 1) // bin_width + 1)
    ]
    schema = ", ".join(
        [
            "_bin bigint, _low bigint, _high bigint",
            *(f"`{name}` string" for name in schemes),
        ]
    )
    join_condition = F.expr(
        f"floor(_code / {bin_width}) = _bin AND _code >= _low AND _code <= _high"
    )
    return (
        df.withColumn("_code", code)
        .join(
            F.broadcast(create_local_df(df.sparkSession, intervals, schema)),
            join_condition,
            "left",
        )
        .drop("_code", "_bin", "_low", "_high")
    )


def _find_first_label(ranges: Sequence[Range], code: int) -> str | None:
    return next((label for low, high, label in ranges if low <= code <= high), None)
