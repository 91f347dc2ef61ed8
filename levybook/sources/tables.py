"""Schemas and Parquet readers for the county's nine source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levybook.sources.files import rebalance_scan

# Assessor roll columns, matching the order and spelling of the source files.
ROLL_COLUMNS = """
    record_type book map item property_status property_use_code tax_area_code exemption_code
    exemption_indicator section township range section_quarter lot block tract situs_street_number
    situs_street_direction situs_street_name situs_street_type situs_street_suffix situs_street_postdir
    situs_suite situs_city situs_zip owners_name owners_deed_number owners_deed_date contos_name
    contos_deed_number contos_deed_date owners_address_1st_line owners_address_2nd_line owners_city
    owners_state owners_zip_code lpv_percent lpv_amount lpv_assessed_value land_assessment_percent
    land_full_cash_value land_assessed_value imp_assessment_percent imp_full_cash_value imp_assessed_value
    wvd_vet_indicator wid_vet_lpv_exemption_assessed_value wid_vet_fpv_exemption_assessed_value acres
    cancel_or_creatation_date current_year_property_status land_source land_override_code
    improvement_source improvement_override_code land_1st land_ratio_1st land_2nd land_ratio_2nd land_3rd
    land_ratio_3rd land_4th land_ratio_4th improvement_1st improvement_ratio_1st improvement_2nd
    improvement_ratio_2nd improvement_3rd improvement_ratio_3rd improvement_4th improvement_ratio_4th
    land_area_type neighborhood_code market_area_code mcr_number subdivision_name mailing_date
    economic_unit number_of_units
""".split()

# Record width of the treasurer's extract, in characters.
RECORD_WIDTH = 550

# Columns copied from the assessor roll alongside each scraped amount.
PARCEL_COLUMNS = [
    "parcel_no",
    "situs_zip",
    "owners_name",
    "property_use_code_major",
    "property_use_code",
    "acres_clean",
]


def text_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


SCHEMAS = {
    "assessor_roll": f"row_id bigint, shard int, {text_schema(ROLL_COLUMNS)}",
    "treasurer_extract": "line_id bigint, line_text string",
    "bill_pages": (
        "fetch_id bigint, parcel_no string, crawl_round int, fetched_at timestamp_ntz, "
        "http_status int, html string, fetch_error string"
    ),
    "scraped_taxes": text_schema([*PARCEL_COLUMNS, "tax_2023", "results"]),
    "parcel_layer": "objectid bigint, apn string, puc string, city string, zipcode string, shape_area double",
    "census_tracts": text_schema(["apn", "tractce"]),
    "zip_codes": text_schema(["zip", "city", "state_id", "county_name", "population"]),
    "record_layouts": "field_id bigint, rec_type string, field_no int, field_name string, width int, decimals int",
    "use_code_ranges": "range_id bigint, scheme string, code_lo int, code_hi int, label string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, ignoring any extra columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_rebalanced_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but spread rows across all cores regardless of file layout, for compute-heavy jobs."""
    df = read_table(spark, tables_dir, name)
    return rebalance_scan(df, by=df.columns[0])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def cast_to_table_schema(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Select `columns` by name (case-insensitive) and cast them to the source table's declared types."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    return df.selectExpr(
        *(f"cast(`{column}` AS {types[column]}) AS `{column}`" for column in columns)
    )
