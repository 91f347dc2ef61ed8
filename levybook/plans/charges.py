"""Compute the treasurer's net tax per parcel: levies minus state aid.

Amounts are represented as fixed-point integers in ten-thousandths of a dollar, so sums are exact and fast.
They are converted to decimals after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.fixed_width import Layouts, implied_decimal_sql, parse_fields
from levybook.plans.treasurer import (
    DISTRICT,
    MAIN,
    load_records,
    filter_by_record_type,
    parcel_key,
)

# Main bill levies, grouped by the assessed value they are charged on, and the extract's state aid fields.
PRIMARY_LEVIES = ["state", "county", "jr_college", "school", "city"]
SECONDARY_LEVIES = [
    "flood",
    "cawcd",
    "bond",
    "other",
    "fire_dist",
    "library",
    "health",
    "elem_sec",
    "hs_sec",
]
SCHOOL_AID_FIELDS = [
    "elem_state_aid_amt",
    "hs_state_aid_amt",
    "addnl_elem_state_aid_amt",
    "addnl_hs_state_aid_amt",
]
LEVY_FIELDS = [
    *(f"{levy}_tax" for levy in PRIMARY_LEVIES + SECONDARY_LEVIES),
    "spec_dist_tax",
]
AID_FIELDS = [*SCHOOL_AID_FIELDS, "spec_dist_state_aid"]
CHARGE_FIELDS = LEVY_FIELDS + AID_FIELDS

UNIT_SCALE = 4


def to_dollars_sql(units_sql: str, decimal_type: str = "decimal(18,4)") -> str:
    """Return SQL that converts an expression in ten-thousandths to an exact dollar amount."""
    return implied_decimal_sql(units_sql, UNIT_SCALE, decimal_type)


def with_charges(
    records: DataFrame, layouts: Layouts, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add every levy and aid field in ten-thousandths; null if unparseable or absent from the record type."""
    return parse_fields(records, layouts, [*CHARGE_FIELDS, *extra_fields], UNIT_SCALE)


def with_record_totals(
    records: DataFrame, layouts: Layouts, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add each record's `levied` and `aid` totals in ten-thousandths, treating null fields as zero."""
    levied_sql, aid_sql = (
        " + ".join(f"coalesce({name}, 0)" for name in names)
        for names in (LEVY_FIELDS, AID_FIELDS)
    )
    charges = with_charges(records, layouts, extra_fields)
    return charges.selectExpr(
        *records.columns, *extra_fields, f"{levied_sql} AS levied", f"{aid_sql} AS aid"
    )


def parse_record_charges(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse tagged main and district records into the input for `net_taxes`."""
    land_layouts = {rec_type: layouts[rec_type] for rec_type in (MAIN, DISTRICT)}
    return with_charges(
        filter_by_record_type(records, *land_layouts), land_layouts
    ).withColumn("parcel_key", parcel_key())


def select_table_charges(main: DataFrame, district: DataFrame) -> DataFrame:
    """Build the input for `net_taxes` from the stored, typed main and district tables."""

    def select_charges(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "tax_ext_parcel_book_map_item AS parcel_key",
            "tax_ext_rec_type AS rec_type",
            *(
                f"cast({name} * {10**UNIT_SCALE} AS bigint) AS {name}"
                for name in CHARGE_FIELDS
                if name in df.columns
            ),
        )

    return select_charges(main).unionByName(
        select_charges(district), allowMissingColumns=True
    )


def net_taxes(charges: DataFrame) -> DataFrame:
    """Aggregate by parcel key: record counts, the sum of each levy and aid field, and the net `treasurer_tax`.

    An all-null field sums to null, which propagates to the totals. As a result, only keys with both a main
    and a district record have a net tax; `validation.validate_strictly` treats missing charges as zero.
    """
    levied_sql = " + ".join(LEVY_FIELDS)
    aid_sql = " + ".join(AID_FIELDS)
    sums = charges.groupBy("parcel_key").agg(
        F.expr(f"count_if(rec_type = '{MAIN}') AS main_count"),
        F.expr(f"count_if(rec_type = '{DISTRICT}') AS district_count"),
        *(F.expr(f"sum({name}) AS {name}") for name in CHARGE_FIELDS),
    )
    decimal_types = {
        name: "decimal(18,4)" if name in SCHOOL_AID_FIELDS else "decimal(18,2)"
        for name in CHARGE_FIELDS
    }
    return sums.selectExpr(
        "parcel_key",
        "main_count",
        "district_count",
        *(
            f"{to_dollars_sql(name, decimal_types[name])} AS {name}"
            for name in CHARGE_FIELDS
        ),
        f"{to_dollars_sql(levied_sql, 'decimal(18,2)')} AS tax_additions",
        f"{to_dollars_sql(aid_sql)} AS tax_subtractions",
        f"{to_dollars_sql(f'{levied_sql} - ({aid_sql})')} AS treasurer_tax",
    )


def load_net_taxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute `net_taxes` directly from the source tables."""
    return net_taxes(parse_record_charges(*load_records(spark, tables_dir)))


def treasurer_net_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the treasurer's total levies, state aid and net tax for each parcel key."""
    return load_net_taxes(spark, tables_dir).drop(*CHARGE_FIELDS)
