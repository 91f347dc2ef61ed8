"""Empty and corrupted variants of the sample county. All corrupted values are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from levybook.sources.tables import SCHEMAS, table_path

CONFIG_TABLES = ["record_layouts", "use_code_ranges"]
ID_COLUMNS = {
    "assessor_roll": "row_id",
    "treasurer_extract": "line_id",
    "bill_pages": "fetch_id",
    "parcel_layer": "objectid",
}

EDGE_CASE_TEXT = [
    None,
    None,
    "",
    "",
    " ",
    "N/A",
    "None",
    "null",
    "a=b",
    "50%",
    "*",
    "..",
    "é É",
    "😀",
    'say "hi", \\',
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#1",
    "0",
    "00",
    "-0",
    "-5",
    "+7",
    " 12 ",
    "12\n",
    "1e3",
    "1e999",
    "5.",
    ".5",
    "1,000",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "١٢",
    "100",
    "0131",
    "9400",
    "99999999999",
    "\0",
    'a\0,"',
    "\v5\f",
    "%2F",
    "{a,b}",
]
EDGE_CASE_FIELDS = [
    "    ",
    " 12 ",
    "-003",
    "+004",
    "1.50",
    "1 2 ",
    "\t007",
    "ÉÉÉÉ",
    "😀123",
    "0000",
    "9999",
    "2M",
    "2S",
    "a",
]
EDGE_CASE_MARKUP = [
    "$5 ",
    "$ 1.00",
    "&#36;5.00",
    "-$12,3456.7",
    "$0.00",
    "$007.10",
    "$1,.5",
    "<h1>Parcel </h1>",
    "<h1>Parcel 1<b></h1>",
    "<tr><td></td><td></td></tr>",
    "<tr><td>Total tax 2023</td><td>n/a</td></tr>",
    "<tr><td>Fee\n</td><td>- &#36;1,0.5</td></tr>",
    "<tr><td>Huge</td><td>12345678901234567</td></tr>",
]
# Start of the hour skipped by the spring DST transition in much of North America.
DST_GAP_START = datetime(2024, 3, 10, 2)


def write_empty_county(source_dir: str, output_dir: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        pq.write_table(
            table if name in CONFIG_TABLES else table.slice(0, 0),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_corrupted_county(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write every row plus corrupted copies (two per row in most tables), in random order with non-contiguous IDs."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        if name not in CONFIG_TABLES:
            copies = (
                rng.sample(rows, len(rows) // 10) if name == "zip_codes" else rows * 2
            )
            rows += [
                _corrupt_row(row, rng)
                for row in copies
                if name != "census_tracts" or rng.random() < 0.2
            ]
        if name in ID_COLUMNS:
            for row, row_id in zip(
                rows, rng.sample(range(-50, 10 * len(rows)), len(rows))
            ):
                row[ID_COLUMNS[name]] = row_id
        if name == "bill_pages":
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    row = dict(row)
    for column, value in row.items():
        if column == "line_text":
            row[column] = _corrupt_line(value, rng)
        elif rng.random() > 0.15:
            continue
        elif column == "html":
            row[column] = rng.choice(
                [None, "", rng.choice(EDGE_CASE_MARKUP) + (value or "")]
                + [rng.choice(EDGE_CASE_MARKUP)]
            )
        elif column == "fetched_at":
            row[column] = DST_GAP_START + timedelta(minutes=10 * rng.randrange(-2, 8))
        elif column == "crawl_round":
            row[column] = rng.choice([0, 1, 2, 3, 7])
        elif column == "http_status":
            row[column] = rng.choice([None, 200, 404])
        elif isinstance(value, str):
            edge_cases = [rng.choice(EDGE_CASE_TEXT), rng.choice(EDGE_CASE_TEXT)]
            row[column] = rng.choice(
                [*edge_cases, value.lower(), f" {value}", value[1:]]
            )
    return row


def _corrupt_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        offset = rng.choice([0, 8, 11, rng.randrange(550), rng.randrange(550)])
        text = rng.choice(EDGE_CASE_FIELDS)
        line = line[:offset] + text + line[offset + len(text) :]
    offset = rng.choice([rng.randrange(20), rng.randrange(len(line) + 1)])
    return rng.choice(
        [
            line,
            line,
            line.rstrip(),
            line[:offset],
            f"{line[:offset]}\r\n{line[offset:]}",
        ]
    )
