"""Exact k-nearest-neighbour search by relative difference in two positive measures, within groups of any size.

The distance from (x, y) to (x2, y2) is |x2-x|/x + |y2-y|/y. The search avoids a cross join within each group:

1. Rows with the same coordinates are merged, keeping only as many IDs as can appear in a result.
2. Each point's neighbours on a Z-order curve give an upper bound on its search radius.
3. In log space that radius is bounded by a square, which overlaps at most four cells of a grid of matching
   resolution. An equi-join on the cell finds every point inside it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.operators.keys import join_lookup, top_n_per_key
from levybook.operators.ordering import RANGE_PARTITION_COLUMN, assign_range_partitions
from levybook.operators.skew import JoinSide, salted_join, salted_join_all
from levybook.runtime import with_join_hint, materialize, materialize_and_count

# The logarithm of any positive double, plus this offset, lies between 0 and twice the offset.
LOG_OFFSET = 1024
# Pads each bounding box by more than the rounding error of its bounds.
FLOAT_TOLERANCE = 1e-9
# (shift, mask) steps that spread a 32-bit integer over alternating bits of a 64-bit integer (Morton encoding).
BIT_INTERLEAVE_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def find_nearest_neighbours(
    df: DataFrame, group_cols: Sequence[str], key: str, x: str, y: str, count: int
) -> DataFrame:
    """For each row, identified by `key`, find the `count` nearest other rows in its group.

    Returns `key`, the 1-based rank `place`, the `neighbour`'s key and the `distance`. Ties go to the smaller key.
    """
    rows = materialize(
        df.select(
            *group_cols,
            F.col(key).alias("id"),
            F.col(x).alias("x"),
            F.col(y).alias("y"),
        )
    )
    point_cols = [*group_cols, "x", "y"]
    # Keep count + 1 candidates throughout, because a row's own ID is only filtered out at the end.
    points = (
        top_n_per_key(rows, point_cols, ["id"], count + 1)
        .groupBy(*point_cols)
        .agg(F.collect_list("id").alias("ids"))
    )
    candidates = _find_points_within_radius(
        _with_search_radius(points, group_cols, count), group_cols
    )
    ranked = top_n_per_key(
        candidates.selectExpr(*point_cols, "distance", "explode(ids) AS neighbour"),
        point_cols,
        ["distance", "neighbour"],
        count + 1,
    )
    nearest = ranked.groupBy(*point_cols).agg(
        F.expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest")
    )
    neighbours_sql = (
        f"slice(filter(nearest, other -> other.neighbour != id), 1, {count})"
    )
    return (
        salted_join(rows, nearest.hint("merge"), point_cols, "inner")
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (index, other)")
        .selectExpr(
            f"id AS `{key}`", "index + 1 AS place", "other.neighbour", "other.distance"
        )
    )


def _distance_sql(other_x: str, other_y: str) -> str:
    return f"abs({other_x} - x) / x + abs({other_y} - y) / y"


def _with_z_order(points: DataFrame) -> DataFrame:
    encoded = points.selectExpr(
        "*",
        *(f"floor((ln({axis}) + {LOG_OFFSET}) * {2**20}) AS z{axis}" for axis in "xy"),
    )
    for shift, mask in BIT_INTERLEAVE_STEPS:
        step_exprs = (
            f"(z{axis} | shiftleft(z{axis}, {shift})) & {mask} AS z{axis}"
            for axis in "xy"
        )
        encoded = encoded.selectExpr(*points.columns, *step_exprs)
    return encoded.selectExpr(*points.columns, "shiftleft(zx, 1) | zy AS z")


def _with_search_radius(
    points: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Add a `radius` covering `count` neighbours, its log-space extents `down` and `up`, and the grid `cell` size."""
    z_order_window = f"OVER (PARTITION BY {', '.join([RANGE_PARTITION_COLUMN, *group_cols])} ORDER BY z, x, y)"
    adjacent_distances = [
        f"coalesce({_distance_sql(f'{window_fn}(x, {offset}) {z_order_window}', f'{window_fn}(y, {offset}) {z_order_window}')}, double('inf'))"
        for window_fn in ("lag", "lead")
        for offset in range(1, count + 2)
    ]
    bounded = (
        assign_range_partitions(_with_z_order(points), [*group_cols, "z", "x", "y"])
        .selectExpr(
            *points.columns,
            f"sort_array(array(0D, {', '.join(adjacent_distances)}))[{count + 1} - size(ids)] AS radius",
        )
        .selectExpr(
            "*",
            f"if(radius < 0.999, {FLOAT_TOLERANCE} - log1p(-radius), {2 * LOG_OFFSET}) AS down",
            f"least({FLOAT_TOLERANCE} + log1p(radius), {2 * LOG_OFFSET}) AS up",
        )
        .selectExpr("*", "pow(4, ceil(log(4, down + up))) AS cell")
    )
    return materialize(bounded)


def _find_points_within_radius(
    points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each point with the `ids` and `distance` of every point within its search radius."""

    def cell_index_sql(position: str) -> str:
        return f"floor(least(greatest({position} + {LOG_OFFSET}, 0), {2 * LOG_OFFSET}) / cell)"

    query_points = points
    for axis in "xy":
        first_cell = cell_index_sql(f"ln({axis}) - down")
        last_cell = cell_index_sql(f"ln({axis}) + up")
        query_points = query_points.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    # Cell sizes are powers of four between FLOAT_TOLERANCE and the full log range: at most about twenty per group.
    grids = with_join_hint(
        *materialize_and_count(
            points.groupBy(*group_cols).agg(F.collect_set("cell").alias("cells"))
        )
    )
    indexed_points = (
        join_lookup(points, grids, group_cols)
        .selectExpr(*group_cols, "x AS x2", "y AS y2", "ids", "explode(cells) AS cell")
        .selectExpr(
            "*", *(f"{cell_index_sql(f'ln({axis}2)')} AS cell_{axis}" for axis in "xy")
        )
    )
    cell_key = F.struct(*group_cols, "cell", "cell_x", "cell_y")
    query_points = query_points.select(
        *group_cols,
        "x",
        "y",
        "radius",
        "cell",
        "cell_x",
        "cell_y",
        F.xxhash64(cell_key).alias("hash"),
    )
    indexed_points = indexed_points.select(
        "x2", "y2", "ids", cell_key.alias("address"), F.xxhash64(cell_key).alias("hash")
    )
    # Salt the join: the coarse cell searched by a distant outlier may contain its entire group.
    return (
        salted_join_all(
            query_points, "hash", JoinSide(indexed_points.hint("merge"), "inner")
        )
        .selectExpr("*", f"{_distance_sql('x2', 'y2')} AS distance")
        .filter(F.when(cell_key == F.col("address"), F.expr("distance <= radius")))
    )
