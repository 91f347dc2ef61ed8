"""Fuzzy matching of owner names, and grouping of owners by shared mailing address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.text import tidied, trimmed, zip5
from levybook.operators.components import build_shared_key_edges, with_component
from levybook.operators.edit_join import find_similar_pairs
from levybook.operators.skew import salted_join
from levybook.plans.roll import load_roll
from levybook.runtime import materialize

MAX_TYPO_EDITS = 2


def select_owner_rows(roll_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select roll rows with a non-null `owner`, along with `parcel_no` and the normalized `street` and `mail_zip`."""
    return roll_df.select(
        tidied("owners_name").alias("owner"),
        "parcel_no",
        tidied("owners_address_1st_line").alias("street"),
        zip5(tidied("owners_zip_code")).alias("mail_zip"),
        *extra_cols,
    ).filter("owner IS NOT NULL")


def find_similar_names(
    roll_df: DataFrame, max_edits: int = MAX_TYPO_EDITS
) -> DataFrame:
    """Return all pairs of normalized names with the same mailing ZIP and an edit distance of at most `max_edits`."""
    names_df = roll_df.select(
        zip5(trimmed("owners_zip_code")).alias("mail_zip"),
        tidied("owners_name").alias("name"),
    )
    pairs_df = find_similar_pairs(
        names_df.filter("mail_zip IS NOT NULL"), ["mail_zip"], "name", max_edits
    )
    return pairs_df.withColumnsRenamed({"a": "name_a", "b": "name_b"})


def build_owner_networks(roll_df: DataFrame) -> DataFrame:
    """Assign each owner to a `network`: a connected component of owners linked by shared addresses.

    Each network is identified by its alphabetically first owner name.
    """
    owner_rows_df = materialize(select_owner_rows(roll_df))
    members_df = materialize(
        with_component(
            owner_rows_df.select("owner", "parcel_no"),
            "owner",
            build_shared_key_edges(owner_rows_df, "owner", ["street", "mail_zip"]),
        )
    )
    network_stats_df = members_df.groupBy("component").agg(
        F.min("owner").alias("network"),
        F.count_distinct("owner").alias("owner_count"),
        F.count_distinct("parcel_no").alias("parcel_count"),
    )
    owners_df = materialize(members_df.select("owner", "component").distinct())
    return salted_join(owners_df, network_stats_df, "component").drop("component")


def similar_owner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find owner names that differ by a typo, as candidates for merging portfolios."""
    return find_similar_names(load_roll(spark, tables_dir))


def owner_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group owners by shared mailing address to identify those who hold parcels under multiple names."""
    return build_owner_networks(load_roll(spark, tables_dir))
