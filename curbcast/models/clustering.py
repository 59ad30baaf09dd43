"""Cluster zones by daily demand profile, for example into morning, evening and night zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, sqrt, zip_with

from curbcast.columns import ZONE_COL
from curbcast.functions.numeric import array_sum
from curbcast.operators.profiles import SHAPE
from curbcast.session import materialize
from curbcast.settings import HOURS_PER_DAY
from curbcast.sources.tables import create_small_dataframe

NUM_RESTARTS = 8


def cluster_daily_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster zones with k-means, capping `num_clusters` at the number of distinct daily profiles.

    Clusters are numbered from 1 in order of their smallest zone id, so cluster ids don't depend on
    random initialization. `distance` is the Euclidean distance from a profile to its centroid.
    """
    features_df = materialize(profiles_df).withColumn(
        "point", array_to_vector(col(SHAPE))
    )
    effective_k = features_df.select(SHAPE).distinct().limit(num_clusters).count()
    for attempt in range(NUM_RESTARTS):
        assigned_df = _assign_clusters(
            features_df, effective_k, seed + attempt, seeding_steps=2 + attempt
        )
        centroids = _compute_centroids(assigned_df)
        if len(centroids) == effective_k:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {NUM_RESTARTS} attempts"
        )

    clusters_df = create_small_dataframe(
        profiles_df.sparkSession,
        [
            (row["label"], cluster_id, row["mean"])
            for cluster_id, row in enumerate(centroids, start=1)
        ],
        "label int, cluster_id int, mean array<double>",
    )
    squared_diffs = zip_with(
        SHAPE, "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    return assigned_df.join(clusters_df, "label").select(
        ZONE_COL,
        "total_trips",
        "cluster_id",
        sqrt(array_sum(squared_diffs)).alias("distance"),
    )


def _assign_clusters(
    features_df: DataFrame, num_clusters: int, seed: int, seeding_steps: int
) -> DataFrame:
    if num_clusters < 2:
        return features_df.withColumn("label", lit(0))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="label",
        k=num_clusters,
        initSteps=seeding_steps,
        maxIter=200,
        tol=1e-6,
        seed=seed,
    )
    return kmeans.fit(features_df).transform(features_df)


def _compute_centroids(assigned_df: DataFrame) -> list[Row]:
    """Return the centroid of each non-empty cluster, ordered by smallest zone id."""
    centroid = array(*(avg(get(SHAPE, hour)) for hour in range(HOURS_PER_DAY)))
    centroids_df = assigned_df.groupBy("label").agg(
        F.min(ZONE_COL).alias("first_zone"), centroid.alias("mean")
    )
    return sorted(centroids_df.collect(), key=lambda row: row["first_zone"])
