"""Edge-case tests for the column expressions. All HTML pages are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levybook.functions.numbers import (
    exceeds_tolerance,
    is_valid_amount,
    number,
    percent_difference,
    whole_number,
)
from levybook.functions.pages import (
    bill_lines,
    extract_amount_by_label,
    extract_line_amount,
    extract_line_label,
    page_amount,
    shown_parcel,
)
from levybook.functions.text import (
    ascii_upper,
    pad_digits,
    tidied,
    trimmed,
    without_line_breaks,
    zip5,
)


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_outputs(column_fn, expected):
        input_df = table([[text] for text in expected], "text string")
        assert dict(input_df.select("text", column_fn("text")).collect()) == expected

    return assert_outputs


def test_number_parses_only_finite_ascii_numbers(check):
    valid = {
        "12": 12.0,
        " -3.10\n": -3.1,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2E3": 1200.0,
        "9.18e-4": 0.000918,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,000",
        "$5",
        "1 2",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1F",
        "١٢",
    ]
    check(number, {**valid, **dict.fromkeys(invalid)})


def test_whole_number_returns_null_for_decimals_and_overflow(check):
    check(
        whole_number,
        {
            "0131": 131,
            " +7\t": 7,
            "-0": 0,
            **dict.fromkeys([None, "", "1.0", "1e3", "9" * 30, "12A"]),
        },
    )


def test_is_valid_amount_accepts_only_plain_unsigned_decimals(check):
    invalid = [
        None,
        "",
        "12\n",
        " 12",
        "-3.10",
        "1,234.50",
        "5.",
        ".5",
        "1e3",
        "timed out after 30.0",
    ]
    check(is_valid_amount, {"0": True, "007.10": True, **dict.fromkeys(invalid, False)})


@pytest.mark.parametrize(
    "expected, amount, off",
    [
        ("110", "100", False),
        ("110.0001", "100", True),
        ("90", "100", False),
        ("89.9999", "100", True),
        # Floating-point rounding would push this difference just over 10%.
        ("1.21", "1.10", False),
        ("-5", "100", True),
        ("0", "0", False),
        ("1", "9" * 40, True),
        (None, "100", None),
        ("100", None, None),
    ],
)
def test_exceeds_tolerance_is_exact_at_boundary(table, expected, amount, off):
    df = table(
        [(expected and Decimal(expected), amount)],
        "expected decimal(18,4), amount string",
    )
    assert df.select(exceeds_tolerance("expected", "amount", 10)).first()[0] is off


def test_percent_difference_is_null_for_zero_amount(check):
    check(
        lambda amount: percent_difference(F.lit(Decimal(150)), amount),
        {"200": 25.0, "0.00": None, None: None},
    )


def test_text_normalization(check):
    check(trimmed, {" a ": "a", "\ta": "\ta", "  ": None, None: None})
    check(tidied, {" de  la   peña ": "DE LA PEÑA", "a\tb": "A\tB", " ": None})
    check(ascii_upper, {"123a": "123A", "ıßa": "ıßA"})
    check(without_line_breaks, {"a\r\nb\n": "ab", "a b": "a b"})
    check(zip5, {"111112222": "11111", "N/A": "N/A", " 1111": " 1111"})
    check(
        lambda text: pad_digits(text, 3),
        {"7": "007", "12": "012", "1A": "1A", "1234": "1234", "1\n": "1\n"},
    )


def test_page_amount_extracts_first_decimal_dollar_amount(check):
    amounts = {
        "$1,234.50 or $9.99": "1234.50",
        "$5 each, -$12,3456.7": "123456.7",
        "x" * 50_000 + "$1.00": "1.00",
    }
    check(
        page_amount,
        {**amounts, **dict.fromkeys([None, "", "$5", "$ 5.00", "&#36;5.00", "$1,.5"])},
    )


def test_page_amount_handles_very_long_number(check):
    check(page_amount, {"$1" + ",000" * 20_000 + ".5": "1" + "000" * 20_000 + ".5"})


def test_parcel_number_is_extracted_from_first_matching_heading(check):
    headings = "<h1>Parcel 1<b></h1><h1>Parcel 123-45-678A</h1><h1>Parcel 9</h1>"
    check(
        shown_parcel,
        {headings: "12345678A", "<h1>Parcel </h1>": "", "<h1>Error</h1>": None},
    )


def test_extracts_bill_line_labels_and_amounts(table):
    cells = [
        ("Aid", "-$1,210.96"),
        ("Total (1)", "&#36; 7"),
        ("Total (1)", "$8"),
        ("Note", "n/a"),
        ("", "1.234"),
    ]
    page_df = table(
        [
            [
                "".join(
                    f"<tr><td>{label}</td><td>{cell}</td></tr>" for label, cell in cells
                )
            ]
        ],
        "html string",
    )
    lines_df = page_df.select(F.explode(bill_lines("html")).alias("line")).select(
        extract_line_label("line"), extract_line_amount("line")
    )
    amounts = [Decimal("-1210.96"), 7, 8, None, None]
    assert lines_df.collect() == [
        (label, amount) for (label, _), amount in zip(cells, amounts)
    ]
    assert page_df.select(
        extract_amount_by_label("html", "Total (1)"),
        extract_amount_by_label("html", "Fee"),
    ).first() == (7, None)
