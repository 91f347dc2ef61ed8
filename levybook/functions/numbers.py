"""Numeric parsing and comparison of monetary amounts.

Every parser validates the text against a regex before casting. This rejects values that Spark's casts would
accept ('NaN', '1d', hexadecimal) and avoids the exception overhead of a failed cast on each malformed value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from levybook.functions.text import ColumnOrName, column

NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
VALID_AMOUNT_PATTERN = r"^\d+(?:\.\d+)?\z"


def number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, fraction, exponent and surrounding whitespace."""
    text = column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer as a bigint, allowing a sign and surrounding whitespace."""
    text = column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_valid_amount(text: ColumnOrName) -> Column:
    """Check whether the text is a successfully scraped amount: digits with an optional fraction. Never null."""
    text = column(text)
    return text.isNotNull() & text.rlike(VALID_AMOUNT_PATTERN)


def parse_valid_amount(text: ColumnOrName) -> Column:
    """Parse an amount as a double, returning null if it is invalid."""
    text = column(text)
    return F.when(text.rlike(VALID_AMOUNT_PATTERN), text.try_cast("double"))


def is_zero_amount(amount: ColumnOrName) -> Column:
    return ~column(amount).rlike("[1-9]")


def percent_difference(expected: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the absolute difference from `expected` as a percentage of a valid `amount`, or null if `amount` is 0."""
    value = column(amount).try_cast("double")
    return F.try_divide(100 * F.abs(column(expected).cast("double") - value), value)


def exceeds_tolerance(
    expected: ColumnOrName, amount: ColumnOrName, tolerance_pct: int
) -> Column:
    """Whether a decimal(18,4) differs from a valid amount by more than `percent` of that amount.

    Compared as decimals to 19 places, so that a difference of exactly `percent` is within the tolerance.
    Null if either side is null.
    """
    if tolerance_pct not in range(90):
        raise ValueError("the tolerance must be a whole percentage below 90")
    expected = column(expected)
    amount = column(amount)
    decimal_amount = amount.try_cast("decimal(34,19)")
    scaled_expected = expected * 100
    is_out_of_range = (scaled_expected > decimal_amount * int(100 + tolerance_pct)) | (
        scaled_expected < decimal_amount * int(100 - tolerance_pct)
    )
    # An amount that overflows the cast is more than ten times any expected value.
    return F.when(
        expected.isNotNull() & amount.isNotNull(),
        F.coalesce(is_out_of_range, F.lit(True)),
    )
