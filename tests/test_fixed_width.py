"""Test fixed-width record splitting and parsing against plain string slicing."""

import random
import re
from decimal import Decimal

import pytest

from levybook.operators.fixed_width import (
    Field,
    load_record_layouts,
    parse_fields,
    split_records,
    with_invalid_numeric_fields,
)
from levybook.plans.treasurer import treasurer_main_records, treasurer_personal_records
from levybook.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, run_reference_query

LAYOUTS = {
    "A": {
        "name": Field("name", 1, 3),
        "tax": Field("tax", 4, 5, 2),
        "rate": Field("rate", 9, 4, 4),
    },
    "B": {"tax": Field("tax", 1, 4, 2)},
}
RECORDS = "id int, rec_type string, record string"


def read_field(record: str, field: Field):
    text = record[field.start - 1 : field.start - 1 + field.width]
    if field.decimals is None:
        return text
    return (
        Decimal(int(text)).scaleb(-field.decimals)
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text, re.ASCII)
        else None
    )


def test_splits_records_by_character_count_ignoring_newlines(table):
    rng = random.Random(1)
    lines = [
        "",
        "\r\n",
        "abcde",
        "GGGGGG",
        "😀" * 5,
        *("".join(rng.choices("aG é😀\n\r ", k=n)) for n in range(40)),
    ]
    records = split_records(table(enumerate(lines), "id int, text string"), "text", 5)
    cleaned_lines = [re.sub("[\r\n]", "", line) for line in lines]
    expected = [
        (n, offset // 5 + 1, line[offset : offset + 5])
        for n, line in enumerate(cleaned_lines)
        for offset in range(0, len(line), 5)
    ]
    assert_same_rows(records, expected)


def test_layouts_follow_field_numbers_not_row_order(table):
    fields = [
        (3, "A", 3, "rate", 4, 4),
        (1, "A", 1, "name", 3, None),
        (4, "B", 1, "tax", 4, 2),
    ]
    assert (
        load_record_layouts(
            table([*fields, (2, "A", 2, "tax", 5, 2)], SCHEMAS["record_layouts"])
        )
        == LAYOUTS
    )


def test_parses_fields_from_edge_case_records(table):
    texts = [
        "Ann001231500",
        "é😀 -0012 +3 ",
        "Bob     12.5",
        "Cy",
        "Dee012",
        "",
        "Eve1 2 3ÉÉÉÉ",
        "Fay\t007\n\x00001",
    ]
    rows = [(n, rec_type, text) for n, text in enumerate(texts) for rec_type in "ABC"]
    names = ["name", "tax", "rate"]
    parsed = parse_fields(table(rows, RECORDS), LAYOUTS, names)

    def get_expected_fields(rec_type, text):
        layout = LAYOUTS.get(rec_type, {})
        return [
            read_field(text, layout[name]) if name in layout else None for name in names
        ]

    assert parsed.dtypes[-2:] == [("tax", "decimal(18,2)"), ("rate", "decimal(18,4)")]
    assert_same_rows(parsed, [(*row, *get_expected_fields(*row[1:])) for row in rows])


def test_parses_numbers_as_scaled_integers(table):
    parsed = parse_fields(
        table([(1, "A", "Ann-01231500")], RECORDS),
        LAYOUTS,
        ["tax", "rate"],
        unit_scale=4,
    )
    assert parsed.select("tax", "rate").first() == (-12300, 1500)


@pytest.mark.parametrize("names, unit_scale", [(["unknown"], None), (["rate"], 2)])
def test_rejects_unknown_fields_and_precision_loss(table, names, unit_scale):
    with pytest.raises(ValueError):
        parse_fields(table([], RECORDS), LAYOUTS, names, unit_scale)


def test_lists_invalid_numeric_fields_in_layout_order(table):
    rows = [
        (1, "A", "Ann001231500"),
        (2, "A", "Ann -123 15 "),
        (3, "A", "Ann"),
        (4, "A", "Ann00123x"),
        (5, "C", ""),
    ]
    invalid_fields = with_invalid_numeric_fields(
        table(rows, RECORDS), LAYOUTS, "bad"
    ).select("id", "bad")
    assert dict(invalid_fields.collect()) == {
        1: None,
        2: None,
        3: "tax,rate",
        4: "rate",
        5: None,
    }


@pytest.mark.parametrize(
    "query, rec_type",
    [(treasurer_main_records, "2M"), (treasurer_personal_records, "2P")],
)
def test_typed_tables_include_all_records_and_fields(
    spark, any_county, layouts, query, rec_type
):
    records = [
        row
        for row in run_reference_query(any_county, "treasurer_record_split")
        if row["record"][11:13] == rec_type
    ]
    layout = layouts[rec_type]
    parsed = query(spark, any_county)
    assert parsed.columns == ["line_id", "record_no", "record", *layout]
    expected = [
        (
            *row.values(),
            *(read_field(row["record"], field) for field in layout.values()),
        )
        for row in records
    ]
    assert_same_rows(parsed, expected)
