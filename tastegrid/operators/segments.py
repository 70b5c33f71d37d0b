"""User segmentation by k-means clustering of factor vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import SEED
from tastegrid.functions.vectors import squared_distance
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.sizing import compute_bound_partition_count
from tastegrid.sources.workspace import materialize, summary_table


@dataclass(frozen=True)
class Segmentation:
    """Clustering result: `members` (`user_id`, `segment_no`, `distance`) and `centers` (`segment_no`, `center`)."""

    members: DataFrame
    centers: DataFrame


def segment_users(
    users: DataFrame, rank: int, n_segments: int, seed: int = SEED
) -> Segmentation:
    """Cluster users into `n_segments` non-empty segments, or fewer if there are not enough distinct vectors.

    Segments are numbered from 0 in order of their smallest user id. Each center is the mean of its members' vectors.
    """
    clustered = _fill_empty_clusters(_cluster(users, n_segments, seed), n_segments)
    mean = F.array(
        *(F.avg(F.col("features")[dim].cast("double")) for dim in range(rank))
    )
    clusters = (
        clustered.groupBy("cluster")
        .agg(F.min("user_id").alias("first_user"), mean.alias("center"))
        .collect()
    )
    center_rows = (
        {**cluster.asDict(), "segment_no": segment_no}
        for segment_no, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster.first_user)
        )
    )
    centers = summary_table(
        users.sparkSession,
        center_rows,
        "cluster int, segment_no int, center array<double>",
    )
    distance = F.sqrt(squared_distance("features", "center", rank))
    members = join_dimensions(clustered, {"cluster": centers}).select(
        "user_id", "segment_no", distance.alias("distance")
    )
    return Segmentation(members, centers.drop("cluster"))


def _cluster(users: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if n_clusters == 1 or users.isEmpty():
        return users.withColumn("cluster", F.lit(0))
    # MLlib samples initial centers by row position, so make partitioning and row order deterministic first.
    sorted_users = users.repartition(
        compute_bound_partition_count(users), "user_id"
    ).sortWithinPartitions("user_id")
    points = sorted_users.withColumn("point", array_to_vector("features"))
    model = KMeans(
        featuresCol="point", predictionCol="cluster", k=n_clusters, seed=seed
    ).fit(points)
    return materialize(model.transform(points).drop("point"))


def _fill_empty_clusters(clustered: DataFrame, n_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with a vector from a cluster that has several distinct vectors."""
    min_user_ids = dict(clustered.groupBy("cluster").agg(F.min("user_id")).collect())
    empty_clusters = sorted(set(range(n_clusters)) - set(min_user_ids))
    if not empty_clusters or not min_user_ids:
        return clustered
    distinct = clustered.groupBy("features").agg(F.min("user_id").alias("user_id"))
    to_reassign = (
        distinct.filter(~F.col("user_id").isin(*min_user_ids.values()))
        .orderBy("user_id")
        .take(len(empty_clusters))
    )
    cluster_col = F.col("cluster")
    for cluster_id, row in zip(empty_clusters, to_reassign):
        cluster_col = F.when(
            F.col("features").cast("array<double>") == F.lit(row.features), cluster_id
        ).otherwise(cluster_col)
    return clustered.withColumn("cluster", cluster_col)
