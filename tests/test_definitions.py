"""Test each query against its SQL definition on sample, corrupted and empty county datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from levybook.catalog import QUERIES
from levybook.definitions import build_definition_sql, has_definition
from tests.helpers import assert_same_rows, run_sql

QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_DEFINITION = [name for name in QUERIES if not has_definition(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield result futures for this module's selected cases. Queries run concurrently because each leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            lambda query, tables_dir: query(spark, tables_dir).toArrow(),
            QUERIES[case["name"]],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["county", "damaged_county", "empty_county"])
@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITION)
def test_query_matches_sql_definition(results, request, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), build_definition_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert actual.num_rows or tables == "empty_county"


@pytest.mark.parametrize("tables", ["empty_county"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
def test_query_without_definition_handles_empty_tables(results, name, tables):
    expected_row_count = 1 if name == "approx_distinct_owners" else 0
    assert results[name, tables].result().num_rows == expected_row_count
