"""Consistency checks for the treasurer's extract, and reconciliation against the assessor's roll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.numbers import whole_number
from levybook.operators.fixed_width import (
    Layouts,
    parse_fields,
    with_invalid_numeric_fields,
)
from levybook.operators.keys import join_lookup, top_n_per_key, latest_per_key
from levybook.plans.charges import (
    PRIMARY_LEVIES,
    SECONDARY_LEVIES,
    UNIT_SCALE,
    to_dollars_sql,
)
from levybook.plans.roll import current_parcels, load_roll
from levybook.plans.treasurer import (
    DISTRICT,
    MAIN,
    RECORD_TYPES,
    load_records,
    filter_by_record_type,
    parcel_key,
    parcel_number,
)
from levybook.runtime import materialize, create_scratch_folder
from levybook.sources.files import store_parquet
from levybook.sources.tables import RECORD_WIDTH

LEVY_BASES = {
    "primary_net_assessed_value": PRIMARY_LEVIES,
    "sec_net_assessed_value": SECONDARY_LEVIES,
}


def find_malformed_records(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Return records that are truncated or have an unknown type, an invalid key or unparseable amounts."""
    flagged = records.withColumns(
        {
            "record_length": F.length("record"),
            "unknown_type": ~F.col("rec_type").isin(RECORD_TYPES),
            "bad_key": ~parcel_key().rlike("^[0-9]{8}"),
        }
    )
    flagged = with_invalid_numeric_fields(
        flagged,
        {rec_type: layouts[rec_type] for rec_type in RECORD_TYPES},
        "bad_fields",
    )
    return flagged.filter(
        f"record_length < {RECORD_WIDTH} OR unknown_type OR bad_key OR bad_fields IS NOT NULL"
    )


def find_value_mismatches(
    roll: DataFrame, records: DataFrame, layouts: Layouts
) -> DataFrame:
    """Return parcels whose land or improvement value differs between the latest bill and the latest roll row."""
    latest_parcels = current_parcels(
        roll,
        whole_number("land_full_cash_value").alias("roll_land"),
        whole_number("imp_full_cash_value").alias("roll_improvement"),
    )
    source_fields = {
        "bill_land": "primary_land_full_cash_value",
        "bill_improvement": "primary_improve_full_cash_value",
    }
    bills = parse_fields(
        filter_by_record_type(records, MAIN), layouts, list(source_fields.values())
    ).withColumns(
        {
            "parcel_no": parcel_number(),
            **{name: whole_number(field) for name, field in source_fields.items()},
        }
    )
    latest_bills = latest_per_key(
        bills, ["parcel_no"], ["line_id", "record_no"], list(source_fields)
    )
    diff_exprs = [
        f"try_subtract(bill_{part}, roll_{part}) AS {part}_gap"
        for part in ("land", "improvement")
    ]
    return (
        latest_parcels.join(latest_bills, "parcel_no")
        .selectExpr("*", *diff_exprs)
        .filter("land_gap != 0 OR improvement_gap != 0")
    )


def find_miscomputed_levies(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Return levies on main bills that differ by more than a cent from rate * net assessed value / 100."""
    base_by_levy = {
        levy: base for base, levies in LEVY_BASES.items() for levy in levies
    }
    fields = [
        *LEVY_BASES,
        *(f"{levy}_{suffix}" for levy in base_by_levy for suffix in ("tax", "rate")),
    ]
    stack_args = ", ".join(
        f"'{levy}', {base}, {levy}_rate, {levy}_tax"
        for levy, base in base_by_levy.items()
    )
    unpivot_expr = (
        f"stack({len(base_by_levy)}, {stack_args}) AS (levy, base, rate, billed_units)"
    )
    return (
        parse_fields(
            filter_by_record_type(records, MAIN),
            {MAIN: layouts[MAIN]},
            fields,
            UNIT_SCALE,
        )
        .withColumns(
            {
                "parcel_key": parcel_key(),
                **{base: whole_number(base) for base in LEVY_BASES},
            }
        )
        .selectExpr("line_id", "record_no", "parcel_key", unpivot_expr)
        # Floating-point precision is enough to filter out the many levies that are within a cent before rounding.
        .filter(
            f"abs(billed_units - double(base) * rate / 100) > {10**UNIT_SCALE // 100}"
        )
        .selectExpr(
            "line_id",
            "record_no",
            "levy",
            "parcel_key",
            f"{to_dollars_sql('billed_units', 'decimal(18,2)')} AS billed",
            f"cast(cast(base AS decimal(16,0)) * {to_dollars_sql('rate')} * 0.01 AS decimal(18,2)) AS expected",
            "cast(billed - expected AS decimal(18,2)) AS gap",
        )
        .filter("abs(gap) > 0.01")
    )


def find_inconsistent_bills(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Count the records that would distort a bill total, per parcel and `fault`, with the first affected line.

    `resent` marks a duplicate of an earlier record, and `conflict` marks records with the same type and sequence
    number but different content. `no_main` marks a district charge without a main bill, and `half_total` marks
    a main bill whose half-tax total is inconsistent with its levies.
    """
    components_by_total = {
        "tot_primary_half_tax": PRIMARY_LEVIES,
        "tot_sec_half_tax": SECONDARY_LEVIES,
    }
    components_by_total = {
        half_total: [f"{levy}_tax" for levy in levies]
        for half_total, levies in components_by_total.items()
    }
    mismatch_exprs = (
        f"abs(2 * {half_total} - {' - '.join(taxes)}) > {10**UNIT_SCALE // 100}"
        for half_total, taxes in components_by_total.items()
    )
    fields = [
        field
        for half_total, taxes in components_by_total.items()
        for field in (half_total, *taxes)
    ]
    parsed = parse_fields(
        filter_by_record_type(records, *RECORD_TYPES),
        {MAIN: layouts[MAIN]},
        fields,
        UNIT_SCALE,
    )
    derived_columns = {
        "parcel_no": parcel_number(),
        "sequence": F.substring("record", 10, 2),
        "digest": F.unhex(F.sha2(F.rtrim("record"), 256)),
        "is_off": F.expr(f"nvl({' OR '.join(mismatch_exprs)}, false)"),
    }
    dedup_keys = ["rec_type", *derived_columns]
    hashed_records = materialize(
        parsed.withColumns(derived_columns).select("line_id", "record_no", *dedup_keys)
    )

    first_duplicates = top_n_per_key(
        hashed_records, ["digest"], ["line_id", "record_no"], 2
    ).filter("place = 2")
    distinct_records = hashed_records.groupBy(*dedup_keys).agg(
        F.count("*").alias("copies"), F.min("line_id").alias("first")
    )
    distinct_records = join_lookup(
        distinct_records,
        first_duplicates.selectExpr("digest", "line_id AS second"),
        ["digest"],
    )
    faults_by_sequence = distinct_records.groupBy(
        "parcel_no", "rec_type", "sequence"
    ).agg(
        F.expr("struct(sum(copies - 1) AS count, min(second) AS first) AS resent"),
        F.expr(
            "struct(if(count(*) > 1, sum(copies), 0) AS count, min(first) AS first) AS conflict"
        ),
        F.expr(
            f"struct(if(rec_type = '{DISTRICT}', sum(copies), 0) AS count, min(first) AS first) AS no_main"
        ),
        F.expr(
            "struct(sum(if(is_off, copies, 0)) AS count, min(if(is_off, first, NULL)) AS first) AS half_total"
        ),
    )
    summary_exprs = (
        f"struct('{fault}' AS fault, sum({fault}.count) AS record_count,"
        f" min(if({fault}.count > 0, {fault}.first, NULL)) AS first_line_id)"
        for fault in ("resent", "conflict", "no_main", "half_total")
    )
    return (
        faults_by_sequence.groupBy("parcel_no")
        .agg(
            F.expr(f"array({', '.join(summary_exprs)}) AS faults"),
            F.bool_or(F.col("rec_type") == MAIN).alias("has_main"),
        )
        .select("parcel_no", "has_main", F.inline("faults"))
        .filter("record_count > 0 AND NOT (fault = 'no_main' AND has_main)")
        .drop("has_main")
    )


def treasurer_bill_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return parcels with duplicate, conflicting, orphaned or incorrectly totalled bill records."""
    return find_inconsistent_bills(*load_records(spark, tables_dir))


def treasurer_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine records that would be dropped or only partially parsed, and return their failure reasons."""
    malformed_records = find_malformed_records(*load_records(spark, tables_dir))
    return store_parquet(
        malformed_records, f"{create_scratch_folder(spark, 'quarantine')}/records"
    ).rows.drop("record")


def cash_value_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return parcels whose cash values differ between the assessor and the treasurer."""
    return find_value_mismatches(
        load_roll(spark, tables_dir), *load_records(spark, tables_dir)
    )


def levy_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every levy from its assessed value and rate, and return those whose billed amount differs."""
    return find_miscomputed_levies(*load_records(spark, tables_dir))
