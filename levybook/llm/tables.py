"""Read corpus tables and materialize operators' intermediate results."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from levybook.runtime import create_scratch_folder, work_folder
from levybook.sources.files import WriteResult, rebalance_scan, store_parquet
from levybook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], WriteResult]


def read_corpus(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, balancing rows across all cores regardless of its file layout."""
    scan = spark.read.parquet(table_path(tables_dir, table_name))
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    return rebalance_scan(scan.select(*columns), by=columns[0])


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in the shared folder. The files are deleted on exit."""
    with work_folder(spark, label) as folder:
        counter = itertools.count()
        yield lambda df: _store(df, f"{folder}/{next(counter)}")


def materialize_for_application(df: DataFrame, label: str) -> WriteResult:
    """Materialize a DataFrame that a result depends on. It stays in the shared folder until the application ends."""
    return _store(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def _store(df: DataFrame, path: str) -> WriteResult:
    """Write a DataFrame to Parquet so it survives executor loss, and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store_parquet(df, path)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
