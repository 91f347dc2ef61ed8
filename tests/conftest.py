import os
from pathlib import Path

import pytest

from levybook.operators.fixed_width import load_record_layouts
from levybook.plans.use_codes import load_use_codes
from levybook.runtime import create_local_df
from levybook.session import build_session
from levybook.sources.tables import read_table
from tests.counties import write_corrupted_county, write_empty_county


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition within the fetch log's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/Denver",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from local rows."""
    return lambda rows, schema: create_local_df(spark, list(rows), schema)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate a large dataset."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_county(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def county(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def layouts(spark, small_county):
    return load_record_layouts(read_table(spark, small_county, "record_layouts"))


@pytest.fixture(scope="session")
def use_codes(spark, small_county):
    return load_use_codes(spark, small_county)


@pytest.fixture(scope="session")
def damaged_county(small_county, tmp_path_factory):
    return write_corrupted_county(small_county, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def empty_county(small_county, tmp_path_factory):
    return write_empty_county(small_county, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["county", "damaged_county"])
def any_county(request):
    return request.getfixturevalue(request.param)
