"""Fixed-width parsing: split lines into records and parse records into typed fields."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.numbers import INTEGER_PATTERN
from levybook.functions.text import empty_to_null, without_line_breaks
from levybook.operators.columns import with_columns_once
from levybook.runtime import collect_bounded

MAX_LAYOUT_FIELDS = 10_000
FIELD_PRECISION = 18


@dataclass(frozen=True)
class Field:
    """A fixed-width field.

    `start` is a 1-based character position. If `decimals` is set, the field is numeric with that many implied
    decimal places.
    """

    name: str
    start: int
    width: int
    decimals: int | None = None


Layout = Mapping[str, Field]
Layouts = Mapping[str, Layout]


def load_record_layouts(record_layouts: DataFrame) -> Layouts:
    """Return each record type's fields by name, laid out contiguously in `field_no` order."""
    layouts: dict[str, dict[str, Field]] = {}
    next_start: dict[str, int] = {}
    rows = collect_bounded(record_layouts, MAX_LAYOUT_FIELDS, "layout fields")
    for row in sorted(rows, key=lambda row: (row.rec_type, row.field_no)):
        start = next_start.get(row.rec_type, 1)
        layouts.setdefault(row.rec_type, {})[row.field_name] = Field(
            row.field_name, start, row.width, row.decimals
        )
        next_start[row.rec_type] = start + row.width
    return layouts


def get_numeric_fields(layout: Layout) -> list[str]:
    return [name for name, field in layout.items() if field.decimals is not None]


def split_records(lines: DataFrame, text_col: str, width: int) -> DataFrame:
    """Explode `text_col` into one row per `width` characters, replacing it with `record_no` and `record`.

    Line breaks are removed first. A trailing partial record is kept, and an empty line produces no rows.
    """
    passthrough_cols = [name for name in lines.columns if name != text_col]
    line = F.col(text_col)
    chunks = F.when(F.octet_length(line).between(1, width), F.array(line)).otherwise(
        F.regexp_extract_all(line, F.lit(f"(?s).{{1,{width}}}"), 0)
    )
    return (
        lines.withColumn(text_col, without_line_breaks(line))
        .select(*passthrough_cols, F.posexplode(chunks).alias("_index", "record"))
        .select(*passthrough_cols, (F.col("_index") + 1).alias("record_no"), "record")
    )


def parse_fields(
    records: DataFrame,
    layouts: Layouts,
    field_names: Sequence[str],
    unit_scale: int | None = None,
) -> DataFrame:
    """Parse the given fields from `record` according to `rec_type`, in a single pass over all record types.

    A field is null if the record's layout does not define it. Text fields keep their padding and are truncated if
    the record is short. Numeric fields are null unless they are digits with an optional sign. They are returned
    as decimal(18, d) or, with `unit_scale`, as bigint multiples of 10**-unit_scale, which are much cheaper to sum
    and shuffle.
    """
    substring_exprs, cast_exprs = [], []
    for name in field_names:
        fields_by_type = {
            rec_type: layout[name]
            for rec_type, layout in layouts.items()
            if name in layout
        }
        if len({field.decimals for field in fields_by_type.values()}) != 1:
            raise ValueError(
                f"the layouts must define {name}, with the same decimals in every record type"
            )
        substring_exprs.append(f"{_substring_by_type_sql(fields_by_type)} AS `{name}`")
        widest_field = max(fields_by_type.values(), key=lambda field: field.width)
        cast_exprs.append(f"{_cast_field_sql(widest_field, unit_scale)} AS `{name}`")
    input_cols = [f"`{name}`" for name in records.columns]
    all_digits = _case_by_type_sql(
        layouts,
        lambda layout: _all_digits_sql(
            layout[x] for x in get_numeric_fields(layout) if x in field_names
        ),
    )
    return (
        _with_ascii_bytes(records)
        .selectExpr(*input_cols, *substring_exprs, f"{all_digits} AS _all_digits")
        .selectExpr(*input_cols, *cast_exprs)
    )


def with_invalid_numeric_fields(
    records: DataFrame, layouts: Layouts, output_col: str
) -> DataFrame:
    """Add `output_col` with the comma-separated names of the record's invalid numeric fields, or null if none."""

    def invalid_fields_sql(layout: Layout) -> str:
        fields = [layout[field] for field in get_numeric_fields(layout)]
        checks = [
            f"if({_substring_sql(field)} RLIKE r'{INTEGER_PATTERN}', NULL, {field.name!r})"
            for field in fields
        ]
        return f"if({_all_digits_sql(fields)}, '', concat_ws({', '.join([repr(','), *checks])}))"

    validated = with_columns_once(
        _with_ascii_bytes(records),
        {output_col: F.expr(_case_by_type_sql(layouts, invalid_fields_sql))},
    )
    return validated.select(
        *records.columns, empty_to_null(output_col).alias(output_col)
    )


def implied_decimal_sql(unscaled_sql: str, scale: int, decimal_type: str) -> str:
    """Build SQL that converts an integer expression in units of 10**-scale to its exact decimal value."""
    return f"cast(({unscaled_sql}) * {Decimal(1).scaleb(-scale):f} AS {decimal_type})"


def _with_ascii_bytes(records: DataFrame) -> DataFrame:
    """Add a binary copy of the record with one byte per character, replacing non-ASCII characters with '?'.

    Spark scans a string from the start to find each field's offset, whereas binary values are sliced directly.
    """
    ascii_bytes_sql = r"binary(if(_is_ascii, record, regexp_replace(record, r'[^\x00-\x7F]', '?'))) AS _bytes"
    return records.selectExpr(
        "*", "length(record) = octet_length(record) AS _is_ascii"
    ).selectExpr("*", ascii_bytes_sql)


def _case_by_type_sql(layouts: Layouts, build_sql: Callable[[Layout], str]) -> str:
    cases = " ".join(
        f"WHEN {rec_type!r} THEN {build_sql(layout)}"
        for rec_type, layout in layouts.items()
    )
    return f"CASE rec_type {cases} END"


def _all_digits_sql(fields: Iterable[Field]) -> str:
    """Build SQL that checks if all fields are filled with digits. Most records pass and skip per-field validation."""
    spans: list[range] = []
    for field in fields:
        start = (
            spans.pop().start
            if spans and spans[-1].stop == field.start
            else field.start
        )
        spans.append(range(start, field.start + field.width))
    length_check = (
        f"length(_bytes) >= {max((span.stop - 1 for span in spans), default=0)}"
    )
    digit_checks = (
        rf"string(substring(_bytes, {span.start}, {len(span)})) RLIKE r'^\d+\z'"
        for span in spans
    )
    return " AND ".join([length_check, *digit_checks])


def _substring_by_type_sql(fields_by_type: Mapping[str, Field]) -> str:
    types_by_field: dict[Field, list[str]] = {}
    for rec_type, field in fields_by_type.items():
        types_by_field.setdefault(field, []).append(repr(rec_type))
    cases = (
        f"WHEN rec_type IN ({', '.join(types)}) THEN {_substring_sql(spec)}"
        for spec, types in types_by_field.items()
    )
    return f"CASE {' '.join(cases)} END"


def _substring_sql(field: Field) -> str:
    byte_slice_sql = f"cast(substring(_bytes, {field.start}, {field.width}) AS string)"
    if field.decimals is not None:
        return byte_slice_sql
    return f"if(_is_ascii, {byte_slice_sql}, substring(record, {field.start}, {field.width}))"


def _cast_field_sql(field: Field, unit_scale: int | None) -> str:
    column = f"`{field.name}`"
    decimals = field.decimals
    if decimals is None:
        return column
    unscaled_sql = f"if(_all_digits OR {column} RLIKE r'{INTEGER_PATTERN}', try_cast({column} AS bigint), NULL)"
    if unit_scale is None:
        # At this precision the product already has the target type, which avoids rounding every value twice.
        precision = max(
            FIELD_PRECISION - decimals - 1, min(field.width, FIELD_PRECISION)
        )
        decimal_type = f"decimal({FIELD_PRECISION},{decimals})"
        return implied_decimal_sql(
            f"try_cast({unscaled_sql} AS decimal({precision},0))",
            decimals,
            decimal_type,
        )
    if unit_scale < decimals:
        raise ValueError(f"{column} has more than {unit_scale} decimals")
    return f"{unscaled_sql} * {10 ** (unit_scale - decimals)}"
