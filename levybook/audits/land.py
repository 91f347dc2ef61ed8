"""Data quality checks for parcel area and location, which all per-acre and per-tract metrics depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import join_lookup, latest_per_key
from levybook.plans.roll import SQUARE_FEET_PER_ACRE, current_parcels, load_roll
from levybook.runtime import materialize
from levybook.sources.tables import read_table

AREA_TOLERANCE_PERCENT = 10
MAP_SHEET_COLUMNS = ["book", "map"]


def find_area_mismatches(
    roll: DataFrame, parcel_layer: DataFrame, tolerance: float = AREA_TOLERANCE_PERCENT
) -> DataFrame:
    """Return parcels whose roll acreage is missing or differs from the map by more than `tolerance` percent.

    Only parcels whose latest shape has a positive, finite area are compared.
    """
    shapes = parcel_layer.filter("apn IS NOT NULL").select(
        F.col("apn").alias("parcel_no"),
        "objectid",
        (F.col("shape_area") / SQUARE_FEET_PER_ACRE).alias("map_acres"),
    )
    latest_shapes = latest_per_key(shapes, ["parcel_no"], ["objectid"], ["map_acres"])
    latest_parcels = current_parcels(roll, F.col("acres_clean").alias("roll_acres"))
    roll_acres = F.col("roll_acres")
    map_acres = F.col("map_acres")
    return (
        latest_parcels.join(
            latest_shapes.filter("map_acres > 0 AND map_acres < double('inf')"),
            "parcel_no",
        )
        .withColumn(
            "gap_percent",
            F.when(roll_acres > 0, 100 * (roll_acres - map_acres) / map_acres),
        )
        .filter(F.col("gap_percent").isNull() | (F.abs("gap_percent") > tolerance))
    )


def propose_tracts(roll: DataFrame, census_tracts: DataFrame) -> DataFrame:
    """Propose a `tractce`, with its `source`, for each parcel that has no tract in the final table.

    The source is 'repeat' for a parcel with multiple rows but one distinct tract, 'border' for a parcel assigned
    whichever of its tracts is most common on its map sheet, and 'sheet' for an unmatched parcel assigned the
    sheet's most common tract. `votes` counts the sheet's unambiguous parcels in the proposed tract.
    Ties go to the lowest tract code, and the source is 'none' if there is no candidate.
    """
    parcel_tracts = (
        census_tracts.filter("apn IS NOT NULL")
        .groupBy(F.col("apn").alias("parcel_no"), "tractce")
        .count()
    )
    tract_summary = parcel_tracts.groupBy("parcel_no").agg(
        F.expr("if(sum(count) = 1, max(tractce), NULL) AS sure_tract"),
        F.count("tractce").alias("tract_count"),
    )
    parcels = materialize(
        current_parcels(roll, *MAP_SHEET_COLUMNS)
        .join(tract_summary, "parcel_no", "left")
        .fillna({"tract_count": 0})
    )
    unambiguous = parcels.filter("sure_tract IS NOT NULL")
    votes = unambiguous.groupBy(
        *MAP_SHEET_COLUMNS, F.col("sure_tract").alias("tractce")
    ).agg(F.count("*").alias("votes"))
    top_tract = F.expr(
        "min_by(struct(tractce, votes), struct(-votes, tractce)) AS winner"
    )

    ambiguous = parcels.filter("sure_tract IS NULL AND tract_count > 0")
    candidates = join_lookup(
        ambiguous, parcel_tracts.filter("tractce IS NOT NULL"), ["parcel_no"], "inner"
    )
    candidate_proposals = (
        join_lookup(candidates, votes, [*MAP_SHEET_COLUMNS, "tractce"])
        .fillna({"votes": 0})
        .groupBy("parcel_no", "tract_count")
        .agg(top_tract)
        .selectExpr(
            "parcel_no", "winner.*", "if(tract_count = 1, 'repeat', 'border') AS source"
        )
    )
    unmatched = join_lookup(
        parcels.filter("tract_count = 0"),
        votes.groupBy(*MAP_SHEET_COLUMNS).agg(top_tract),
        MAP_SHEET_COLUMNS,
    )
    sheet_proposals = unmatched.selectExpr(
        "parcel_no",
        "winner.tractce",
        "nvl(winner.votes, 0) AS votes",
        "nvl2(winner, 'sheet', 'none') AS source",
    )
    return candidate_proposals.unionByName(sheet_proposals)


def parcel_area_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return parcels whose roll acreage is missing or inconsistent with the map, along with the map acreage."""
    return find_area_mismatches(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "parcel_layer")
    )


def parcel_tract_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a census tract for parcels that would otherwise be excluded from per-tract totals."""
    return propose_tracts(
        load_roll(spark, tables_dir), read_table(spark, tables_dir, "census_tracts")
    )
