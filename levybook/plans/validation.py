"""Validate scraped tax amounts against totals computed from the treasurer's records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import (
    exceeds_tolerance,
    is_valid_amount,
    is_zero_amount,
    percent_difference,
)
from levybook.functions.text import ascii_upper
from levybook.operators.fixed_width import Layouts
from levybook.operators.skew import JoinSide, salted_join, salted_join_all
from levybook.plans.backfill import tax_backfill
from levybook.plans.charges import to_dollars_sql, load_net_taxes, with_record_totals
from levybook.plans.consolidate import tax_per_acre
from levybook.plans.pages import RECHECK_CRAWL, AmountLookup, make_log_lookup
from levybook.plans.treasurer import (
    DISTRICT,
    MAIN,
    load_records,
    filter_by_record_type,
    parcel_number,
)
from levybook.runtime import materialize, run_concurrently, create_scratch_folder
from levybook.sources.files import WriteResult, store_parquet
from levybook.sources.tables import read_table

log = logging.getLogger(__name__)

TOLERANCE_PERCENT = 10


def is_disputed(tolerance: int) -> Column:
    """Check whether `treasurer_tax` and `tax_2023` differ by more than `tolerance` percent.

    A null on either side or a zero `tax_2023` does not count as a dispute.
    """
    return exceeds_tolerance("treasurer_tax", "tax_2023", tolerance) & ~is_zero_amount(
        "tax_2023"
    )


def get_expected_taxes(net_taxes: DataFrame) -> DataFrame:
    """Return `treasurer_tax` by `parcel_no`, excluding null amounts."""
    return net_taxes.selectExpr("parcel_key AS parcel_no", "treasurer_tax").filter(
        "treasurer_tax IS NOT NULL"
    )


def find_disputes(
    backfilled: DataFrame,
    net_taxes: DataFrame,
    amounts: AmountLookup,
    tolerance: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Return backfilled rows that fail the tolerance check, with the treasurer's totals and the refetched amount."""
    joined = salted_join(
        backfilled, _select_parcel_totals(net_taxes), "parcel_no", "inner"
    )
    disputed = materialize(joined.filter(is_disputed(tolerance)))
    refetched = salted_join_all(
        disputed,
        "parcel_no",
        JoinSide(amounts(disputed, RECHECK_CRAWL), "left", repeats=False),
    )
    dispute_columns = {
        "diff_percentage": percent_difference("treasurer_tax", "tax_2023"),
        "treasurer_verified": F.lit("N"),
        "rescraped_treasurer_tax": F.col("amount"),
    }
    return refetched.withColumns(dispute_columns).drop("amount")


def classify_dispute_outcomes(
    disputes: DataFrame, tolerance: int = TOLERANCE_PERCENT
) -> DataFrame:
    """Return the amounts from `find_disputes` with an `outcome` classifying each refetch."""
    refetched_amount = F.col("rescraped_treasurer_tax")
    outcome = (
        F.when(refetched_amount.isNull(), "no_amount")
        .when(is_zero_amount(refetched_amount), "zero")
        .when(
            exceeds_tolerance("treasurer_tax", refetched_amount, tolerance), "still_off"
        )
        .otherwise("settled")
    )
    return disputes.select(
        "parcel_no",
        "situs_zip",
        "tax_2023",
        "treasurer_tax",
        "diff_percentage",
        refetched_amount,
        percent_difference("treasurer_tax", refetched_amount).alias(
            "new_diff_percentage"
        ),
        outcome.alias("outcome"),
    )


def write_disputes(
    backfilled: DataFrame,
    net_taxes: DataFrame,
    amounts: AmountLookup,
    output_dir: str,
    tolerance: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Overwrite the intermediate table `output_dir/disputes` and return its rows."""
    disputes = store_parquet(
        find_disputes(backfilled, net_taxes, amounts, tolerance),
        f"{output_dir}/disputes",
    )
    log.info(
        "validation: %d rows differ by more than %d%%", disputes.row_count, tolerance
    )
    return disputes.rows


def verify_taxes(
    backfilled: DataFrame,
    net_taxes: DataFrame,
    disputes: DataFrame,
    tolerance: int = TOLERANCE_PERCENT,
    recompute_per_acre: bool = False,
) -> DataFrame:
    """Join the treasurer's totals to every row, apply refetched amounts and flag remaining disputes as 'N'.

    'Y' means "not disputed" and includes rows that cannot be checked. `tax_per_acre` still reflects
    the original amount unless `recompute_per_acre` is set.
    """
    replacements = (
        disputes.select("parcel_no", "rescraped_treasurer_tax").dropna().distinct()
    )
    verified = (
        salted_join(
            backfilled,
            _select_parcel_totals(net_taxes).join(replacements, "parcel_no", "left"),
            "parcel_no",
        )
        .withColumn("tax_2023", F.coalesce("rescraped_treasurer_tax", "tax_2023"))
        .withColumn(
            "treasurer_verified", F.when(is_disputed(tolerance), "N").otherwise("Y")
        )
        .drop("rescraped_treasurer_tax")
    )
    return (
        verified.withColumn("tax_per_acre", tax_per_acre())
        if recompute_per_acre
        else verified
    )


def validate(
    backfilled: DataFrame,
    net_taxes: DataFrame,
    amounts: AmountLookup,
    output_dir: str,
    tolerance: int = TOLERANCE_PERCENT,
    recompute_per_acre: bool = False,
) -> WriteResult:
    """Write `output_dir/disputes` to avoid fetching pages twice, then use it to build `output_dir/verified`.

    Both input DataFrames are read twice and should be backed by stored tables.
    """
    disputes = write_disputes(backfilled, net_taxes, amounts, output_dir, tolerance)
    verified = verify_taxes(
        backfilled, net_taxes, disputes, tolerance, recompute_per_acre
    )
    return store_parquet(verified, f"{output_dir}/verified")


def validate_strictly(
    scraped: DataFrame,
    records: DataFrame,
    layouts: Layouts,
    tolerance: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Add a verification flag to valid scraped amounts, covering cases that `verify_taxes` misses.

    Each part of a split parcel is compared with its own records, missing charges count as zero, and rows
    without a main bill are flagged 'U' for unchecked.
    """
    net_tax_sql = f"if(bool_or(rec_type = '{MAIN}'), {to_dollars_sql('sum(levied - aid)')}, NULL) AS treasurer_tax"
    bills = (
        with_record_totals(filter_by_record_type(records, MAIN, DISTRICT), layouts)
        .groupBy(ascii_upper(parcel_number()).alias("piece"))
        .agg(F.expr(net_tax_sql))
    )
    valid_rows = scraped.filter(is_valid_amount("tax_2023"))
    scraped_amounts = valid_rows.select(
        "parcel_no", "tax_2023", ascii_upper("parcel_no").alias("piece")
    )
    flag = (
        F.when(F.col("treasurer_tax").isNull(), "U")
        .when(exceeds_tolerance("treasurer_tax", "tax_2023", tolerance), "N")
        .otherwise("Y")
    )
    joined = salted_join(scraped_amounts, bills, "piece")
    return joined.select(
        "parcel_no", "tax_2023", "treasurer_tax", flag.alias("treasurer_verified")
    )


def load_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the flagged rows from the source tables, omitting the per-levy totals that reports don't need."""
    backfilled, net_taxes, amounts = _load_inputs(
        spark, tables_dir, ["parcel_key", "treasurer_tax"]
    )
    flagged = verify_taxes(
        backfilled, net_taxes, find_disputes(backfilled, net_taxes, amounts)
    )
    return store_parquet(
        flagged, f"{create_scratch_folder(spark, 'validation')}/flagged"
    ).rows


def treasurer_tax_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate backfilled amounts against the treasurer's totals, refetch disputed ones and write the flagged rows."""
    return validate(
        *_load_inputs(spark, tables_dir, ["*"]),
        create_scratch_folder(spark, "validation"),
    ).rows


def treasurer_dispute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every disputed row in full, with all levy and aid totals, to help trace the discrepancy."""
    return write_disputes(
        *_load_inputs(spark, tables_dir, ["*"]),
        create_scratch_folder(spark, "validation"),
    )


def treasurer_discrepancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report discrepancies with the treasurer's totals and whether refetching resolved them."""
    return classify_dispute_outcomes(
        find_disputes(*_load_inputs(spark, tables_dir, ["parcel_key", "treasurer_tax"]))
    )


def split_aware_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate scraped amounts per parcel split, distinguishing unchecked rows from verified ones."""
    return validate_strictly(
        read_table(spark, tables_dir, "scraped_taxes"), *load_records(spark, tables_dir)
    )


def _select_parcel_totals(net_taxes: DataFrame) -> DataFrame:
    return net_taxes.drop("main_count", "district_count").withColumnRenamed(
        "parcel_key", "parcel_no"
    )


def _load_inputs(
    spark: SparkSession, tables_dir: str, net_tax_columns: list[str]
) -> tuple[DataFrame, DataFrame, AmountLookup]:
    net_tax_path = f"{create_scratch_folder(spark, 'net-taxes')}/net_taxes"
    backfilled, net_taxes = run_concurrently(
        spark,
        lambda: tax_backfill(spark, tables_dir),
        lambda: store_parquet(
            load_net_taxes(spark, tables_dir).select(net_tax_columns), net_tax_path
        ).rows,
    )
    return (
        backfilled,
        net_taxes,
        make_log_lookup(read_table(spark, tables_dir, "bill_pages")),
    )
