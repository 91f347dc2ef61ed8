"""Synthetic test documents and the edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.tables import SCHEMAS
from levybook.sources.tables import table_path

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "id",
    "tag",
    "size",
    "count",
    "span",
    "origin",
    "rank",
    "_id",
    "_tag",
    "_found",
    "_result",
    "_salt",
    "a.b",
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    return " ".join(
        f"w{'é' * (n % 3)}{n}"
        for n in (rng.randrange(vocabulary) for _ in range(num_words))
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_documents(rng: random.Random, first_id: int = 1000) -> list[tuple]:
    """Return rows covering null and duplicate IDs, null, empty and blank text, duplicate rows and a very long text."""
    passage = random_text(rng, 60)
    other_passage = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        passage,
        f"{random_text(rng, 40_000)} {passage}",
        "\x00😀  ",
    ]
    duplicate_row = (first_id + 50, random_text(rng, 50))
    duplicate_id_rows = [
        (first_id + 60, other_passage),
        (first_id + 60, f"{other_passage} more"),
    ]
    null_id_rows = [
        (None, f"{passage} again"),
        (None, random_text(rng, 30)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *null_id_rows,
        (-5, "negative id"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert df.select(
        *(f"`{name}`" for name in CLASHING_COLUMNS)
    ).distinct().collect() == [tuple(CLASHING_COLUMNS)]


def read_sample_rows(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(tables_dir, name), columns=[*columns]
        ).to_pylist()
    ]


def run_corpus_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        return pa.table(connection.sql(query))
