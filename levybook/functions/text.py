"""String normalization for names, codes and keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every column, matching how CSV input is read."""
    return df.replace("", None)


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def tidied(text: ColumnOrName) -> Column:
    """Trim, collapse repeated spaces and convert to uppercase, returning null if the result is empty."""
    return F.upper(F.regexp_replace(trimmed(text), " {2,}", " "))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase only a-z, so that non-ASCII letters are never converted to ASCII ones."""
    text = column(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    )


def without_line_breaks(text: ColumnOrName) -> Column:
    text = column(text)
    # Line breaks are rare, and checking for one is much cheaper than a regex replacement.
    return F.when(
        text.contains("\n") | text.contains("\r"), F.regexp_replace(text, "[\r\n]", "")
    ).otherwise(text)


def zip5(text: ColumnOrName) -> Column:
    """Return the first five characters of a ZIP or ZIP+4 code."""
    return F.substring(text, 1, 5)


def pad_digits(text: ColumnOrName, width: int) -> Column:
    """Restore leading zeros by left-padding digit strings to `width`. Longer or non-numeric strings are unchanged."""
    text = column(text)
    is_short_number = (F.length(text) < width) & text.rlike(r"^[0-9]+\z")
    return F.when(is_short_number, F.lpad(text, width, "0")).otherwise(text)
