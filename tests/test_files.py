"""Round-trip tests for CSV, text and shapefiles, using synthetic edge cases to stress each format."""

import random
import struct

import pytest
from pyspark.errors import PythonException

from levybook.operators.fixed_width import split_records
from levybook.plans.full_run import RunOutput, run_pipeline
from levybook.sources import filesystem
from levybook.sources.deliveries import format_extract_line
from levybook.sources.files import read_lines, store_csv, store_parquet
from levybook.sources.fixed_text import read_fixed_text
from levybook.sources.shapefile import read_attributes
from tests.counties import EDGE_CASE_TEXT
from tests.helpers import assert_same_rows


def write_dbase(path, field_widths: dict[str, int], records: list[str]) -> str:
    """Write a dBASE file and return its path. Each record must start with its deletion flag and already be padded."""
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_widths),
        1 + sum(field_widths.values()),
    )
    descriptors = (
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in field_widths.items()
    )
    path.write_bytes(
        b"".join(
            [header, *descriptors, b"\r", "".join(records).encode("latin-1"), b"\x1a"]
        )
    )
    return str(path)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_preserves_edge_case_text_and_all_null_rows(table, tmp_path, single_file):
    rows = [(text, text, 1e-10) for text in EDGE_CASE_TEXT] + [(None, None, None)] * 2
    stored = store_csv(
        table(rows, "a string, b string, x double"), str(tmp_path), single_file
    )
    assert_same_rows(stored.rows, [(a or None, b or None, x) for a, b, x in rows])
    assert stored.row_count == len(rows)
    assert (len(list(tmp_path.glob("*.csv"))) == 1) == single_file


def test_csv_preserves_quotes_newlines_and_control_characters(table, tmp_path):
    rng = random.Random(7)
    characters = "a é,\"'\\#\n\r\t\0\x1a\x85\u2028\ufeff\uffff"
    rows = [
        ["".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in range(3)]
        for _ in range(3000)
    ]
    assert_same_rows(
        store_csv(table(rows, "a string, b string, c string"), str(tmp_path)).rows, rows
    )


@pytest.mark.parametrize("store", [store_csv, store_parquet])
def test_empty_write_overwrites_existing_data(table, tmp_path, store):
    store(table([[1], [2]], "n int"), str(tmp_path))
    stored = store(table([], "n int"), str(tmp_path))
    assert (stored.rows.collect(), stored.row_count, stored.rows.dtypes) == (
        [],
        0,
        [("n", "int")],
    )


def test_preserves_line_order_across_files_and_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"line {n}" if n % 7 else "" for n in range(300)]
    (tmp_path / "a 1%.dat").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.dat").write_text("\n".join(lines[200:]))
    rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [row.line_text for row in rows] == lines
    assert len({row.line_id for row in rows}) == len(lines)


@pytest.mark.parametrize("range_bytes", [331, 1 << 20])
def test_reads_undelimited_records_regardless_of_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices("ab 1é€😀", k=length))
        for length in (5, 8000, 0, 3, 700, 14, 200)
    ]
    (tmp_path / "a.dat").write_text("\r\n".join(lines[:-1]), "utf-8-sig", newline="")
    (tmp_path / "b.dat").write_text(lines[-1], "utf-8")
    df = read_fixed_text(spark, str(tmp_path), 7, range_bytes)
    records = (
        split_records(df, "line_text", 7).orderBy("line_id", "record_no").collect()
    )
    assert [row.record for row in records] == [
        line[offset : offset + 7] for line in lines for offset in range(0, len(line), 7)
    ]
    assert (df.rdd.getNumPartitions() > 40) == (range_bytes == 331)


def test_numbered_lines_preserve_ids(spark, table, tmp_path):
    lines = [(7, "é\ttab "), (-3, ""), (2**40, " 😀")]
    table(lines, "line_id bigint, line_text string").select(
        format_extract_line(numbered=True)
    ).write.text(f"{tmp_path}/text")
    assert_same_rows(read_lines(spark, f"{tmp_path}/text", numbered=True), lines)


def test_reads_shapefile_attributes_across_chunks_and_files(spark, tmp_path):
    records = [f" {n:08}12.5Peña " for n in range(50)]
    write_dbase(
        tmp_path / "north.dbf",
        {"APN": 8, "AREA": 4, "City": 5},
        [*records, "*deleted 0.00Gone ", " " * 18],
    )
    south_path = write_dbase(
        tmp_path / "south 2.dbf", {"CITY": 3, "apn": 2}, [" Ord07"]
    )
    empty_path = write_dbase(tmp_path / "none.dbf", {"APN": 1, "CITY": 1}, [])
    paths = [str(tmp_path / "north.shp"), f"file:{south_path}", empty_path]
    attributes = read_attributes(
        spark, paths, ["apn", "city"], "latin-1", chunk_bytes=100
    ).drop("encoding")
    assert attributes.rdd.getNumPartitions() > 10
    assert_same_rows(
        attributes,
        [*((f"{n:08}", "Peña") for n in range(50)), (None, None), ("07", "Ord")],
    )


def test_missing_attribute_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no attribute puc"):
        read_attributes(
            spark, [write_dbase(tmp_path / "map.dbf", {"APN": 1}, [])], ["apn", "puc"]
        )


@pytest.mark.parametrize(
    "declared, codec", [("1252", "cp1252"), ("850\r\n", "cp850"), ("88591", "latin-1")]
)
def test_pipeline_reads_shapefile_with_declared_encoding(
    spark, tmp_path, declared, codec
):
    (tmp_path / "parcel_layer").mkdir()
    record = " 12Peña3".encode(codec).decode("latin-1")
    write_dbase(
        tmp_path / "parcel_layer/map.dbf",
        {"APN": 1, "PUC": 1, "CITY": 4, "ZIPCODE": 1},
        [record],
    )
    (tmp_path / "parcel_layer/map.cpg").write_text(declared)
    run_pipeline(spark, str(tmp_path), f"{tmp_path}/output", until="layer")
    assert RunOutput(spark, f"{tmp_path}/output").read_csv("layer").collect() == [
        ("1", "2", "Peña", "3")
    ]


def test_unknown_encoding_and_undecodable_bytes_raise_descriptive_errors(
    spark, tmp_path
):
    path = write_dbase(tmp_path / "map.dbf", {"CITY": 4}, [" Peña"])
    with pytest.raises(PythonException, match="city in .*map.dbf holds .*f1"):
        read_attributes(spark, [path], ["city"]).collect()
    (tmp_path / "map.cpg").write_text("9999")
    with pytest.raises(ValueError, match="unknown encoding '9999'"):
        read_attributes(spark, [path], ["city"])


def test_glob_handles_special_characters_in_names(spark, tmp_path):
    names = sorted(["plain", "a,b", "a b", "two\nlines", "Peña"])
    for name in names:
        (tmp_path / name).mkdir()
    assert filesystem.glob(spark, f"{tmp_path}/*") == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert (
        filesystem.glob(spark, f"{tmp_path}/plain/*")
        == filesystem.glob(spark, f"{tmp_path}/missing")
        == []
    )
