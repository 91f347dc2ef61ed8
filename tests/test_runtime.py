"""Tests for cluster runtime behavior: shared storage, collect and broadcast limits, and task retries."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from levybook.operators.ordering import ordered_scan
from levybook.operators.skew import HOT_ROWS_SETTING, salted_join
from levybook.runtime import (
    MAX_BROADCAST_ROWS,
    SHARED_FOLDER_SETTING,
    collect_bounded,
    with_join_hint,
    materialize_and_count,
    create_scratch_folder,
    get_shared_folder,
    work_folder,
)
from levybook.sources.files import store_parquet
from tests.helpers import assert_same_rows, get_final_plan


@pytest.fixture
def flaky_rows(spark):
    """Return IDs 0 to 299, a third of them with key 0, from tasks that fail at the end of their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up failure")

    df = spark.range(300, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_scratch_space_uses_shared_folder_and_only_work_folders_are_removed(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            SHARED_FOLDER_SETTING: str(tmp_path),
        }
    )
    scratch_path = Path(create_scratch_folder(spark, "kept"))
    with work_folder(spark, "passing") as work_path:
        assert set(tmp_path.iterdir()) == {scratch_path, Path(work_path)}
    assert list(tmp_path.iterdir()) == [scratch_path]


def test_cluster_does_not_fall_back_to_local_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 5 ids"):
        collect_bounded(spark.range(6), 5, "ids")


@pytest.mark.parametrize(
    "row_count, join",
    [(MAX_BROADCAST_ROWS, "Broadcast"), (MAX_BROADCAST_ROWS + 1, "SortMerge")],
)
def test_join_hint_respects_broadcast_threshold(spark, row_count, join):
    assert join in get_final_plan(
        spark.range(10).join(with_join_hint(spark.range(row_count), row_count), "id")
    )


def test_task_retries_do_not_double_count_or_duplicate_rows(flaky_rows, tmp_path):
    for df, row_count in [
        materialize_and_count(flaky_rows),
        store_parquet(flaky_rows, f"{tmp_path}/rows"),
    ]:
        assert row_count == 300 and sorted(row.id for row in df.collect()) == list(
            range(300)
        )


def test_salting_and_range_partitioning_tolerate_task_retries(
    spark, configure, many_tasks, flaky_rows
):
    configure({HOT_ROWS_SETTING: "10"})
    joined_df = salted_join(
        flaky_rows, spark.range(300).selectExpr("id AS key", "1 AS one"), "key"
    )
    numbered_df = ordered_scan(joined_df, [], ["id"], sums=["one"])
    assert_same_rows(
        numbered_df.select("id", "running_one"), [(n, n + 1) for n in range(300)]
    )
