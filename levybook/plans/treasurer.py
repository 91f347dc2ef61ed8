"""Parse the treasurer's fixed-width extract into one typed table per record type."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.fixed_width import (
    Layouts,
    load_record_layouts,
    get_numeric_fields,
    parse_fields,
    split_records,
)
from levybook.runtime import run_concurrently, create_scratch_folder, work_folder
from levybook.sources.deliveries import format_extract_line
from levybook.sources.files import WriteResult, read_lines, store_parquet
from levybook.sources.tables import (
    RECORD_WIDTH,
    read_rebalanced_table,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

MAIN, DISTRICT, PERSONAL = "2M", "2S", "2P"
TABLE_NAMES = {MAIN: "main", DISTRICT: "district", PERSONAL: "personal"}
RECORD_TYPES = list(TABLE_NAMES)


def parcel_key() -> Column:
    """Extract a record's book, map and item, the key shared by all parts of a split parcel."""
    return F.substring("record", 1, 8)


def parcel_number() -> Column:
    """Build the assessor's parcel number from the parcel key and the optional split letter."""
    return F.concat(parcel_key(), F.trim(F.substring("record", 9, 1)))


def tag_records(lines: DataFrame) -> DataFrame:
    """Split `line_text` into records and add `rec_type`, keeping records of unknown types."""
    return split_records(lines, "line_text", RECORD_WIDTH).withColumn(
        "rec_type", F.substring("record", 12, 2)
    )


def filter_by_record_type(records: DataFrame, *rec_types: str) -> DataFrame:
    return records.filter(F.col("rec_type").isin(*rec_types))


def parse_typed_records(
    records: DataFrame, layouts: Layouts, rec_type: str
) -> DataFrame:
    """Filter to one record type and parse every field in its layout."""
    layout = layouts[rec_type]
    return parse_fields(
        filter_by_record_type(records, rec_type), {rec_type: layout}, list(layout)
    ).drop("rec_type")


def ingest_extract(
    lines: DataFrame, layouts: Layouts, output_dir: str
) -> dict[str, WriteResult]:
    """Write all records to `output_dir/records`, plus one typed table per known record type under `output_dir`.

    Records are partitioned by target `table` ('none' for unknown types), so each typed table reads only its partition.
    """
    when_clauses = " ".join(
        f"WHEN '{rec_type}' THEN '{name}'" for rec_type, name in TABLE_NAMES.items()
    )
    routed = tag_records(lines).withColumn(
        "table", F.expr(f"CASE rec_type {when_clauses} ELSE 'none' END")
    )
    records = store_parquet(routed, f"{output_dir}/records", partition_by="table")

    def write_table(rec_type: str) -> WriteResult:
        partition = records.rows.filter(F.col("table") == TABLE_NAMES[rec_type])
        return store_parquet(
            parse_typed_records(partition, layouts, rec_type),
            f"{output_dir}/{TABLE_NAMES[rec_type]}",
        )

    write_results = run_concurrently(
        lines.sparkSession,
        *(partial(write_table, rec_type) for rec_type in RECORD_TYPES),
    )
    tables = dict(zip(RECORD_TYPES, write_results))
    log.info(
        "treasurer extract: %d records, %s",
        records.row_count,
        {t: r.row_count for t, r in tables.items()},
    )
    return tables


def compute_control_totals(
    tables: Mapping[str, DataFrame], layouts: Layouts
) -> DataFrame:
    """Count and sum every numeric field in the typed tables for reconciliation with the treasurer's totals."""

    def compute_table_totals(rec_type: str) -> DataFrame:
        field_exprs = (
            f"struct({name!r} AS field_name, count(*) AS record_count, count(`{name}`) AS value_count,"
            f" cast(sum(`{name}`) AS decimal(28,4)) AS total)"
            for name in get_numeric_fields(layouts[rec_type])
        )
        totals = tables[rec_type].selectExpr(
            f"array({', '.join(field_exprs)}) AS fields"
        )
        return totals.select(F.lit(rec_type).alias("rec_type"), F.inline("fields"))

    return reduce(
        DataFrame.union,
        (compute_table_totals(t) for t in tables if get_numeric_fields(layouts[t])),
    )


def load_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Layouts]:
    """Load the tagged records and their layouts directly from the source tables."""
    lines = read_rebalanced_table(spark, tables_dir, "treasurer_extract")
    return tag_records(lines), load_record_layouts(
        read_table(spark, tables_dir, "record_layouts")
    )


def treasurer_record_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the extract's variable-length lines into numbered 550-character records."""
    return split_records(
        read_table(spark, tables_dir, "treasurer_extract"), "line_text", RECORD_WIDTH
    )


def treasurer_main_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the main parcel bills to a typed table."""
    return _write_typed_table(spark, tables_dir, MAIN)


def treasurer_district_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the special district charges to a typed table."""
    return _write_typed_table(spark, tables_dir, DISTRICT)


def treasurer_personal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the personal property bills to a typed table."""
    return _write_typed_table(spark, tables_dir, PERSONAL)


def treasurer_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the extract from text files and return the control totals of the output tables."""
    lines, record_layouts = read_tables(
        spark, tables_dir, "treasurer_extract", "record_layouts"
    )
    layouts = load_record_layouts(record_layouts)
    with work_folder(spark, "extract") as staging_dir:
        lines.select(format_extract_line(numbered=True)).write.text(
            f"{staging_dir}/text"
        )
        staged_lines = read_lines(spark, f"{staging_dir}/text", numbered=True)
        tables = ingest_extract(
            staged_lines, layouts, create_scratch_folder(spark, "treasurer")
        )
    return compute_control_totals(
        {rec_type: table.rows for rec_type, table in tables.items()}, layouts
    )


def _write_typed_table(
    spark: SparkSession, tables_dir: str, rec_type: str
) -> DataFrame:
    output_path = f"{create_scratch_folder(spark, 'treasurer')}/{TABLE_NAMES[rec_type]}"
    return store_parquet(
        parse_typed_records(*load_records(spark, tables_dir), rec_type), output_path
    ).rows
