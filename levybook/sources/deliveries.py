"""Read and write the folder of raw files delivered by the county offices:

    assessor/          one CSV file, or folder of CSV files, per shard of the roll
    treasurer/         the fixed-width extract as text
    parcel_layer/      the parcel map's shapefile, or its attribute table as CSV
    zip_codes/, census_tracts/, record_layouts/, use_code_ranges/     CSV with a header row
    bill_pages/        the Parquet log of fetched pages

Source tables can be exported to this layout row for row, so that ingestion can also run on archived data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from levybook.functions.text import without_line_breaks
from levybook.runtime import run_concurrently
from levybook.sources import filesystem
from levybook.sources.files import csv_writer
from levybook.sources.fixed_text import read_fixed_text
from levybook.sources.office_csv import read_csv_shards, read_office_csv
from levybook.sources.shapefile import read_attributes
from levybook.sources.tables import (
    RECORD_WIDTH,
    ROLL_COLUMNS,
    SCHEMAS,
    read_rebalanced_table,
    read_table,
    cast_to_table_schema,
)

CSV_TABLES = [
    "parcel_layer",
    "zip_codes",
    "census_tracts",
    "record_layouts",
    "use_code_ranges",
]


@dataclass(frozen=True)
class Delivery:
    """A folder of raw files exposed as source tables."""

    spark: SparkSession
    path: str

    def read(self, table: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read a source table. Only the requested `columns` (default: all) need to be present in the files."""
        columns = columns or StructType.fromDDL(SCHEMAS[table]).names
        return cast_to_table_schema(self._scan(table, columns), table, columns)

    def write(self, table: str, df: DataFrame) -> None:
        if table == "assessor_roll":
            csv_writer(df).partitionBy("shard").save(f"{self.path}/assessor")
            if not self._shards():
                csv_writer(df.drop("shard")).save(f"{self.path}/assessor/shard=1")
        elif table == "treasurer_extract":
            df.select(format_extract_line()).write.text(f"{self.path}/treasurer")
        elif table in CSV_TABLES:
            csv_writer(df).save(f"{self.path}/{table}")
        else:
            df.write.parquet(f"{self.path}/{table}")

    def fill(self, tables_dir: str, with_pages: bool = True) -> None:
        """Export the Parquet source tables as raw files to this folder, which must be new or empty."""
        if filesystem.glob(self.spark, f"{self.path}/*"):
            raise FileExistsError(f"{self.path} already holds files")
        table_names = ["treasurer_extract", *CSV_TABLES, *["bill_pages"] * with_pages]
        tables = {
            "assessor_roll": read_rebalanced_table(
                self.spark, tables_dir, "assessor_roll"
            ),
            **{name: read_table(self.spark, tables_dir, name) for name in table_names},
        }
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def _scan(self, table: str, columns: Sequence[str]) -> DataFrame:
        if table == "assessor_roll":
            return read_csv_shards(self.spark, self._shards(), ROLL_COLUMNS)
        if table == "treasurer_extract":
            return read_fixed_text(self.spark, f"{self.path}/treasurer", RECORD_WIDTH)
        if table not in CSV_TABLES:
            return self.spark.read.schema(SCHEMAS[table]).parquet(
                f"{self.path}/{table}"
            )
        if shapefiles := filesystem.glob(self.spark, f"{self.path}/{table}/*.dbf"):
            return read_attributes(self.spark, shapefiles, columns)
        return read_office_csv(self.spark, f"{self.path}/{table}")

    def _shards(self) -> list[str]:
        return filesystem.glob(self.spark, f"{self.path}/assessor/[!._]*")


def format_extract_line(numbered: bool = False) -> Column:
    """Format a treasurer extract row as a line of text, prefixed with its ID and a tab if `numbered`."""
    text = without_line_breaks("line_text")
    return (F.concat_ws("\t", "line_id", text) if numbered else text).alias("value")
