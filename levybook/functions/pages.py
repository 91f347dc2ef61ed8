"""Column expressions for extracting fields from bill page HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levybook.functions.text import ColumnOrName, empty_to_null

# Patterns for the treasurer's pages: dollar amounts, the heading, and the parts of a bill line item.
DOLLAR_AMOUNT_PATTERN = r"\$([0-9]++(?:,[0-9]++)*+\.[0-9]++)"
HEADING_PATTERN = "<h1>Parcel ([^<]*)</h1>"
LINE_START = "<tr><td>"
LINE_MIDDLE = "</td><td>"
LINE_END = "</td></tr>"
CELL_FORMATTING_PATTERN = "&#36;|[$, ]"
CELL_AMOUNT_PATTERN = r"^-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def page_amount(html: ColumnOrName) -> Column:
    """Extract the page's first dollar amount as a string without '$' or commas, or null if there is none."""
    return empty_to_null(
        F.replace(F.regexp_extract(html, DOLLAR_AMOUNT_PATTERN, 1), F.lit(","))
    )


def shown_parcel(html: ColumnOrName) -> Column:
    """Extract the parcel number, without dashes, from the page's first heading, or null if there is no heading."""
    return F.replace(
        F.regexp_extract(
            F.regexp_substr(html, F.lit(HEADING_PATTERN)), HEADING_PATTERN, 1
        ),
        F.lit("-"),
    )


def bill_lines(html: ColumnOrName) -> Column:
    """Extract the page's line items in order. Parse each with `extract_line_label` and `extract_line_amount`."""
    return F.regexp_extract_all(
        html, F.lit(f"{LINE_START}([^<]*{LINE_MIDDLE}[^<]*){LINE_END}"), 1
    )


def extract_line_label(line: ColumnOrName) -> Column:
    return F.substring_index(line, LINE_MIDDLE, 1)


def extract_line_amount(line: ColumnOrName) -> Column:
    return _parse_cell_amount(F.substring_index(line, LINE_MIDDLE, -1))


def extract_amount_by_label(html: ColumnOrName, label: str) -> Column:
    """Extract the amount from the first line item whose label matches `label` exactly."""
    return _parse_cell_amount(
        F.regexp_extract(
            html, rf"{LINE_START}\Q{label}\E{LINE_MIDDLE}([^<]*){LINE_END}", 1
        )
    )


def _parse_cell_amount(cell: Column) -> Column:
    cleaned = F.regexp_replace(cell, CELL_FORMATTING_PATTERN, "")
    return F.regexp_substr(cleaned, F.lit(CELL_AMOUNT_PATTERN)).cast("decimal(18,2)")
