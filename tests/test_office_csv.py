"""Tests for reading source CSV files, checked against Python's csv writer. Edge-case values are synthetic."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from levybook.sources.files import FULL_ID_RANGE, read_csv
from levybook.sources.office_csv import read_csv_shards, read_office_csv
from tests.counties import EDGE_CASE_TEXT
from tests.helpers import assert_same_rows

MULTILINE_TEXT = [
    '"\n"',
    "\n",
    "three\n\nlines",
    "a line\nlike,a,record\nwithin",
    '\n""\n',
    "x\na,b,c\r\ny",
    ',"',
]


@pytest.fixture(autouse=True, params=[700, 1 << 27])
def split_bytes(configure, request):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(request.param),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    return request.param


def test_shards_allow_different_column_order_case_and_extra_columns(spark, tmp_path):
    shards = {
        "1.csv": 'BOOK,MAP\n007,"a,\nb"\n8,c\n',
        "2.csv": "Map,Column1,book\nd,stray,9\n",
        "3.csv": "BOOK,MAP\n",
    }
    for name, text in shards.items():
        (tmp_path / name).write_text(text)
    df = read_csv_shards(
        spark, [str(tmp_path / name) for name in shards], ["book", "map"]
    )
    assert df.columns == ["row_id", "shard", "book", "map"]
    assert [row[1:] for row in sorted(df.collect())] == [
        (1, "007", "a,\nb"),
        (1, "8", "c"),
        (2, "9", "d"),
    ]


@pytest.mark.parametrize(
    "line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig"), ("\r", "utf-8")]
)
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, split_bytes, line_end, encoding
):
    rng = random.Random(7)
    files = [
        [rng.choices(EDGE_CASE_TEXT + MULTILINE_TEXT, k=3) for _ in range(200)]
        for _ in range(2)
    ]
    files[0][5][1] = f"a value over several splits{line_end}" * 80
    files[1][9] = ["a", "b", "c"]
    for index, rows in enumerate(files):
        with open(
            tmp_path / f"{index}.csv", "w", newline="", encoding=encoding
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["a", "b", "c"], *rows, [], ["total"]]
            )
    df = read_office_csv(spark, str(tmp_path), FULL_ID_RANGE)
    expected = [
        tuple(text or None for text in row)
        for rows in files
        for row in [*rows, ["total", None, None]]
    ]
    assert [row[1:] for row in df.orderBy("row_id").collect()] == expected
    assert (df.select(F.spark_partition_id()).distinct().count() > 10) == (
        split_bytes == 700
    )


@pytest.mark.parametrize("size", ['5" pipe', 'pipe 5"'])
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, size):
    (tmp_path / "roll.csv").write_text(
        "a,b\n" + f'{size},1\n"two\nlines",2\n{size},"3\n"\n' * 100
    )
    assert_same_rows(
        read_office_csv(spark, str(tmp_path)),
        [(size, "1"), ("two\nlines", "2"), (size, "3\n")] * 100,
    )


def test_header_and_line_ending_are_detected_per_file(spark, tmp_path):
    (tmp_path / "1 [a]%.csv").write_bytes(b"apn,tractce\nA,1\n")
    (tmp_path / "2.csv").write_bytes(b"TRACTCE,note,APN\r2,x,B\r")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"tractce,apn\r\n3,C"))
    (tmp_path / "4.csv").write_bytes(b"")
    df = read_office_csv(spark, str(tmp_path), FULL_ID_RANGE)
    assert df.columns == ["row_id", "apn", "tractce"]
    assert_same_rows(df, [(0, "A", "1"), (1, "B", "2"), (2, "C", "3")])


def test_unterminated_quote_raises(spark, tmp_path):
    (tmp_path / "roll.csv").write_text('a,b\n"open,1\n' + "swallowed,2\n" * 200)
    with pytest.raises(ValueError, match="ends within a quoted value"):
        read_office_csv(spark, str(tmp_path))


def test_read_csv_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("apn,tractce\nA,1\n")
    (tmp_path / "2.csv").write_text("tractce,apn\n2,B\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path)).collect()
