"""Reports on the treasurer's charges across all three record types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import whole_number
from levybook.operators.fixed_width import Layouts, implied_decimal_sql, parse_fields
from levybook.operators.keys import latest_per_key
from levybook.plans.charges import (
    CHARGE_FIELDS,
    PRIMARY_LEVIES,
    SECONDARY_LEVIES,
    UNIT_SCALE,
    to_dollars_sql,
    with_charges,
    with_record_totals,
)
from levybook.plans.treasurer import (
    DISTRICT,
    MAIN,
    PERSONAL,
    RECORD_TYPES,
    load_records,
    filter_by_record_type,
    parcel_number,
)


def summarize_levies_by_area(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute the count, total and personal property subtotal of each levy and aid field per tax area."""
    # Aggregate before unpivoting so the 20x row expansion applies to a few summary rows rather than every record.
    totals_sql = ", ".join(
        f"struct('{name}' AS field_name, count({name}) AS n, sum(cast({name} AS decimal(19,0))) AS units)"
        for name in CHARGE_FIELDS
    )
    personal_units_sql = f"sum(if(rec_type = '{PERSONAL}', units, 0))"
    return (
        with_charges(
            filter_by_record_type(records, *RECORD_TYPES), layouts, ["area_code"]
        )
        .groupBy("area_code", "rec_type")
        .agg(F.expr(f"array({totals_sql}) AS totals"))
        .select("area_code", "rec_type", F.inline("totals"))
        .filter("n > 0")
        .groupBy("area_code", "field_name")
        .agg(
            F.sum("n").alias("value_count"),
            F.expr(to_dollars_sql("sum(units)", "decimal(28,4)")).alias("total"),
            F.expr(to_dollars_sql(personal_units_sql, "decimal(28,4)")).alias(
                "personal_total"
            ),
        )
    )


def compute_full_bills(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute each parcel's taxes by record type, state aid and net tax, deduplicating redelivered records."""
    # Deduplicate on a 32-byte digest to avoid shuffling the full 550-character records.
    digest = F.unhex(F.sha2(F.rtrim("record"), 256))
    deduplicated = (
        with_record_totals(filter_by_record_type(records, *RECORD_TYPES), layouts)
        .select(parcel_number().alias("parcel_no"), digest, "rec_type", "levied", "aid")
        .distinct()
    )
    rec_type_by_column = {
        "main_tax": MAIN,
        "district_tax": DISTRICT,
        "personal_tax": PERSONAL,
    }
    return deduplicated.groupBy("parcel_no").agg(
        F.count("*").alias("record_count"),
        *(
            F.expr(
                to_dollars_sql(
                    f"sum(if(rec_type = '{rec_type}', levied, 0))", "decimal(18,2)"
                )
            ).alias(name)
            for name, rec_type in rec_type_by_column.items()
        ),
        F.expr(to_dollars_sql("sum(aid)")).alias("state_aid"),
        F.expr(to_dollars_sql("sum(levied - aid)")).alias("net_tax"),
    )


def compute_forgone_taxes(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Break down the tax on full assessed value per tax area, using each parcel's latest main bill.

    The total is split into tax forgone through the primary value limit, exemptions and personal relief, and tax levied.
    Bills with an unparseable value or rate are counted but excluded from the sums.
    """
    value_fields = {
        "limited": ["primary_land_assessed_value", "primary_improve_assessed_value"],
        "assessed": ["sec_land_assessed_value", "sec_improve_assessed_value"],
        "primary_net": ["primary_net_assessed_value"],
        "secondary_net": ["sec_net_assessed_value"],
    }
    levy_groups = {"primary_rate": PRIMARY_LEVIES, "secondary_rate": SECONDARY_LEVIES}
    terms = {
        **value_fields,
        **{
            term: [f"{levy}_rate" for levy in levies]
            for term, levies in levy_groups.items()
        },
    }
    fields = [
        "area_code",
        "assr_exempt_code",
        *(field for columns in terms.values() for field in columns),
    ]
    bills = (
        parse_fields(
            filter_by_record_type(records, MAIN),
            {MAIN: layouts[MAIN]},
            fields,
            UNIT_SCALE,
        )
        .withColumns(
            {
                field: whole_number(field)
                for columns in value_fields.values()
                for field in columns
            }
        )
        .withColumns(
            {
                term: F.expr(" + ".join(columns)).cast("decimal(14,0)")
                for term, columns in terms.items()
            }
        )
        .withColumn("parcel_no", parcel_number())
    )
    # Rates are in ten-thousandths of a dollar per $100, so these amounts are exact millionths of a dollar.
    latest_bills = latest_per_key(
        bills, ["parcel_no"], ["line_id", "record_no"], [*fields[:2], *terms]
    ).selectExpr(
        "area_code",
        "assessed * (primary_rate + secondary_rate) AS full_tax",
        "(assessed - limited) * primary_rate AS limit_cost",
        "primary_net * primary_rate + secondary_net * secondary_rate AS levied_tax",
        "full_tax - limit_cost - levied_tax AS rest",
        "if(assr_exempt_code = ' ', 0, rest) AS exempt_cost",
        "rest - exempt_cost AS relief_cost",
    )
    sum_exprs = (
        F.expr(
            implied_decimal_sql(
                f"sum(if(rest IS NULL, 0, {name}))", UNIT_SCALE + 2, "decimal(38,6)"
            )
        ).alias(name)
        for name in (
            "full_tax",
            "limit_cost",
            "exempt_cost",
            "relief_cost",
            "levied_tax",
        )
    )
    count_exprs = F.count("*").alias("bill_count"), F.expr(
        "count_if(rest IS NULL) AS skipped_count"
    )
    return latest_bills.groupBy("area_code").agg(*count_exprs, *sum_exprs)


def forgone_tax_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the tax forgone in each tax area due to value limits, exemptions and personal relief."""
    return compute_forgone_taxes(*load_records(spark, tables_dir))


def levy_totals_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report totals for each levy and each type of state aid by tax area."""
    return summarize_levies_by_area(*load_records(spark, tables_dir))


def full_bill_by_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each parcel's complete bill, with a separate row for each part of a split parcel."""
    return compute_full_bills(*load_records(spark, tables_dir))
