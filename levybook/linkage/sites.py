"""Group parcels that were purchased or are operated together into sites, such as a shop and its parking lot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.components import connected_components, build_shared_key_edges
from levybook.operators.skew import salted_join
from levybook.plans.consolidate import parcel_taxes
from levybook.plans.roll import current_parcels, load_roll
from levybook.runtime import materialize
from levybook.sources.tables import read_table

LINK_COLUMNS = ["owners_deed_number", "economic_unit"]


def assemble_sites(roll_df: DataFrame, scraped_df: DataFrame) -> DataFrame:
    """Return each parcel that is transitively linked to others by deed or economic unit, with its site's totals.

    A site is identified by its lowest parcel number. Tax and acreage totals include only parcels that have both.
    """
    parcels_df = materialize(current_parcels(roll_df, *LINK_COLUMNS, "acres_clean"))
    link_keys_df = parcels_df.select(
        "parcel_no", F.posexplode(F.array(*LINK_COLUMNS)).alias("kind", "tie")
    ).filter("trim(tie) != ''")
    members_df = connected_components(
        build_shared_key_edges(link_keys_df, "parcel_no", ["kind", "tie"])
    ).toDF("parcel_no", "site")
    parcel_metrics_df = parcels_df.filter("acres_clean > 0").join(
        parcel_taxes(scraped_df).filter("tax IS NOT NULL"), "parcel_no"
    )
    site_totals_df = (
        members_df.join(parcel_metrics_df, "parcel_no", "left")
        .groupBy("site")
        .agg(
            F.min("parcel_no").alias("site_no"),
            F.count("*").alias("parcel_count"),
            F.sum("tax").alias("site_tax"),
            F.sum("acres_clean").alias("site_acres"),
            F.expr("site_tax / site_acres AS site_tax_per_acre"),
        )
    )
    return salted_join(members_df, site_totals_df, "site").drop("site")


def parcel_assemblages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the site-level tax per acre for each parcel in a site."""
    return assemble_sites(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "scraped_taxes")
    )
