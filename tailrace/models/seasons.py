"""Clustering of dams by seasonal fill profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.numbers import exact_mean
from tailrace.models.fills import filter_plausible_fills
from tailrace.sources.scratch import materialize

Centroids = Sequence[Sequence[float]]

_MONTHS = range(1, 13)
# Round profiles so that those differing only by floating-point error compare equal.
_DECIMALS = 9
_REASSIGNMENT_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def build_seasonal_profiles(history: DataFrame) -> DataFrame:
    """Return mean-centred monthly average fills for dams with data in all 12 calendar months."""
    month = F.month("date")
    means = F.array(
        *(exact_mean(F.when(month == number, F.col("fill"))) for number in _MONTHS)
    )
    return (
        filter_plausible_fills(history)
        .groupBy("dam_id")
        .agg(means.alias("means"))
        .withColumn("level", _array_sum(F.col("means")) / len(_MONTHS))
        .filter(F.col("level").isNotNull())
        .select(
            "dam_id",
            (F.array_max("means") - F.array_min("means")).alias("swing"),
            F.transform(
                "means", lambda m: F.round(m - F.col("level"), _DECIMALS)
            ).alias("profile"),
        )
    )


def cluster_dams(history: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster seasonal profiles with k-means and return ``(dam_id, swing, cluster, distance)``.

    ``distance`` is the Euclidean distance to the centroid of the dam's cluster. No cluster is left
    empty as long as there are enough distinct profiles.
    """
    profiles = materialize(build_seasonal_profiles(history))
    if profiles.isEmpty():
        centroids = [[0.0] * len(_MONTHS)]
        clustered = profiles.withColumn("cluster", _nearest_centroid(centroids))
    else:
        features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters, seed=seed, tol=0.05, maxIter=_MAX_ITERATIONS, solver="row"
        )
        initial_centroids = [c.tolist() for c in k_means.fit(features).clusterCenters()]
        clustered, centroids = _refine_clusters(profiles, initial_centroids, n_clusters)
    distance = F.get(_centroid_distances(centroids), "cluster")
    return clustered.select("dam_id", "swing", "cluster", distance.alias("distance"))


def _refine_clusters(
    profiles: DataFrame, centroids: Centroids, n_clusters: int
) -> tuple[DataFrame, Centroids]:
    """Run further k-means iterations, as ``KMeans`` may stop early or leave a cluster empty."""
    mean_profile = F.array(*(F.avg(F.col("profile")[month - 1]) for month in _MONTHS))
    for _ in range(_MAX_ITERATIONS):
        clustered = profiles.withColumn("cluster", _nearest_centroid(centroids))
        means = [
            mean
            for _, mean in sorted(
                clustered.groupBy("cluster").agg(mean_profile).collect()
            )
        ]
        reassignment_rate, (max_distance, farthest_profile) = clustered.agg(
            F.avg((_nearest_centroid(means) != F.col("cluster")).cast("double")),
            F.max(F.struct(F.array_min(_centroid_distances(means)), "profile")),
        ).first()
        if len(means) < n_clusters and max_distance > 10.0 ** -(_DECIMALS + 1):
            means.append(farthest_profile)
        elif (
            len(means) == len(centroids)
            and reassignment_rate <= _REASSIGNMENT_TOLERANCE
        ):
            return clustered, means
        centroids = means
    raise RuntimeError(f"the seasonal groups did not settle in {_MAX_ITERATIONS} steps")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _centroid_distances(centroids: Centroids) -> Column:
    def distance(centroid: Column) -> Column:
        return F.sqrt(
            _array_sum(F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))
        )

    return F.transform(F.lit([list(centroid) for centroid in centroids]), distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
