"""Neighbourhood types: census tracts clustered by their land use mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.operators.keys import join_lookup
from levybook.operators.skew import salted_join
from levybook.plans.tracts import get_parcel_tracts
from levybook.plans.use_codes import UseCodes, load_use_codes, with_categories
from levybook.runtime import materialize, materialize_and_count, run_concurrently
from levybook.sources.tables import read_tables

CLUSTER_COUNT = 5
# k-means converges to a local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 3
# The default solver fails when initialized with fewer centroids than clusters, which happens with very few mixes.
KMEANS_PARAMS = {"solver": "row", "weightCol": "tracts", "predictionCol": "cluster"}


def compute_land_use_mixes(
    parcel_layer: DataFrame, census_tracts: DataFrame, use_codes: UseCodes
) -> DataFrame:
    """Compute each tract's `shape_count` and `mix`, the share of its shapes in each major category, in label order."""
    categories = sorted({entry.label for entry in use_codes.major})
    shapes = parcel_layer.selectExpr("apn AS parcel_no", "puc")
    tract_shapes = salted_join(
        shapes, get_parcel_tracts(census_tracts).dropna(), "parcel_no", "inner"
    )
    shares = ", ".join(
        f"count_if(category = {index + 1}) / count(*)"
        for index in range(len(categories))
    )
    return (
        with_categories(tract_shapes, "puc", use_codes)
        .filter("major_category IS NOT NULL")
        .withColumn(
            "category", F.array_position(F.lit(categories), F.col("major_category"))
        )
        .groupBy("tractce")
        .agg(F.count("*").alias("shape_count"), F.expr(f"array({shares}) AS mix"))
    )


def cluster_tracts(tracts: DataFrame, cluster_count: int = CLUSTER_COUNT) -> DataFrame:
    """Replace each tract's `mix` with its k-means `cluster` and its `distance` from the centroid.

    Each distinct mix is clustered once, weighted by its tract count, so identical mixes always share a cluster.
    """
    tracts = materialize(tracts)
    mixes, mix_count = materialize_and_count(
        tracts.groupBy("mix").agg(F.count("*").alias("tracts")).orderBy("mix")
    )
    if not mix_count:
        return tracts.selectExpr("* EXCEPT (mix)", "0 AS cluster", "0D AS distance")
    points = mixes.withColumn("features", array_to_vector("mix"))
    estimators = [
        KMeans(k=cluster_count, seed=seed, **KMEANS_PARAMS)
        for seed in range(KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        tracts.sparkSession,
        *(lambda kmeans=kmeans: kmeans.fit(points) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))

    assignments = _with_distance(best_model.transform(points))
    used_clusters = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    # k-means may leave a cluster empty. Reassigning the worst-fitting mix to it can only lower the total error.
    for empty_cluster in sorted(set(range(cluster_count)) - used_clusters)[
        : mix_count - len(used_clusters)
    ]:
        farthest_mix = assignments.orderBy(F.desc("distance"), "mix").first().mix
        new_cluster = F.when(
            F.col("mix") == F.lit(farthest_mix), empty_cluster
        ).otherwise(F.col("cluster"))
        assignments = _with_distance(assignments.withColumn("cluster", new_cluster))
    return join_lookup(tracts, assignments.drop("tracts"), ["mix"]).drop("mix")


def tract_land_use_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the census tracts into five neighbourhood types."""
    parcel_layer, tracts = read_tables(
        spark, tables_dir, "parcel_layer", "census_tracts"
    )
    return cluster_tracts(
        compute_land_use_mixes(parcel_layer, tracts, load_use_codes(spark, tables_dir))
    )


def _with_distance(assignments: DataFrame) -> DataFrame:
    assignments = materialize(assignments.select("mix", "tracts", "cluster"))
    centroids = (
        assignments.selectExpr(
            "cluster", "tracts", "posexplode(mix) AS (category, share)"
        )
        .groupBy("cluster", "category")
        .agg(F.expr("sum(tracts * share) / sum(tracts) AS share"))
        .groupBy("cluster")
        .agg(
            F.expr("sort_array(collect_list(struct(category, share))).share AS centre")
        )
    )
    distance = "sqrt(aggregate(zip_with(mix, centre, (a, b) -> pow(a - b, 2)), 0D, (total, x) -> total + x))"
    # Safe to broadcast: there is only one row per cluster.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.selectExpr(
        "mix", "tracts", "cluster", f"{distance} AS distance"
    )
