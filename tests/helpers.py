"""Helpers for comparing results and querying the source tables without Spark."""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from levybook.definitions import build_definition_sql
from levybook.sources.tables import SCHEMAS, table_path


def run_sql(tables_dir: str, query: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the source tables, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        for name, table in overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def run_reference_query(tables_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(tables_dir, build_definition_sql(name)).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, using floats only as tiebreakers."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = (row.values() for row in rows.to_pylist())
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def normalize_text(text: str | None) -> str | None:
    """Trim and collapse spaces and convert to uppercase. Return None if the result is empty."""
    return re.sub(" +", " ", (text or "").strip(" ")).upper() or None


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    """Group the values of (key, value) pairs by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def merge_overlapping_sets(sets: Iterable[Iterable]) -> set[frozenset]:
    """Merge sets that overlap directly or transitively into connected components."""
    component_by_member: dict[Hashable, frozenset] = {}
    for members in sets:
        merged = frozenset().union(
            *(component_by_member.get(member, {member}) for member in members)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return set(component_by_member.values())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
