"""Builders for small test source tables. All parcels, owners, addresses and pages are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levybook.operators.fixed_width import Layouts
from levybook.plans.treasurer import RECORD_WIDTH, tag_records
from levybook.runtime import create_local_df
from levybook.sources.tables import SCHEMAS

CRAWL_START = datetime(2024, 3, 4, 8)


def make_source_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a source table from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        SCHEMAS[table_name],
    )


def make_raw_roll(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build raw roll records in the given order. Each defaults to a house with a unique parcel number."""
    rows_with_defaults = (
        {
            "row_id": n,
            "shard": 1,
            "record_type": "100",
            "property_use_code": "0131",
            **split_parcel_number(f"{n:08}"),
            **row,
        }
        for n, row in enumerate(rows, 1)
    )
    return make_source_table(spark, "assessor_roll", rows_with_defaults)


def split_parcel_number(parcel_no: str) -> dict[str, str]:
    return {"book": parcel_no[:3], "map": parcel_no[3:5], "item": parcel_no[5:]}


def scraped_taxes(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    defaults = {
        "situs_zip": "11111",
        "results": "11111",
        "property_use_code": "0131",
        "acres_clean": "2",
    }
    return make_source_table(
        spark, "scraped_taxes", ({**defaults, **row} for row in rows)
    )


def bill_pages(
    spark: SparkSession, fetches: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Build a fetch log from (parcel_no, crawl_round, minute, amount) tuples. A missing amount means a timeout."""

    def make_fetch_row(
        fetch_id: int,
        parcel_no: str | None,
        crawl_round: int,
        minute: float,
        amount: str | None,
    ) -> dict:
        response = (
            {"http_status": 200, "html": f"<b>${amount}</b>"}
            if amount
            else {"fetch_error": "timed out"}
        )
        fetched_at = CRAWL_START + timedelta(minutes=minute)
        return {
            "fetch_id": fetch_id,
            "parcel_no": parcel_no,
            "crawl_round": crawl_round,
            "fetched_at": fetched_at,
            **response,
        }

    return make_source_table(
        spark,
        "bill_pages",
        (make_fetch_row(n, *fetch) for n, fetch in enumerate(fetches, first_id)),
    )


def record(
    layouts: Layouts, rec_type: str, parcel_no: str, **fields: float | str
) -> str:
    """Build a fixed-width treasurer record. Numeric fields default to zero and accept dollar amounts or raw text."""
    key_fields = {
        "tax_ext_parcel_book_map_item": parcel_no[:8],
        "item_split": parcel_no[8:],
        "tax_ext_rec_type": rec_type,
    }
    segments = []
    for name, field in layouts[rec_type].items():
        value = {**key_fields, **fields}.get(name, "" if field.decimals is None else 0)
        is_text = isinstance(value, str)
        segments.append(
            value.ljust(field.width)
            if is_text
            else f"{round(value * 10**field.decimals):0{field.width}}"
        )
    return "".join(segments).ljust(RECORD_WIDTH)


def make_tagged_records(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return tag_records(
        create_local_df(spark, list(enumerate(lines, 1)), SCHEMAS["treasurer_extract"])
    )
