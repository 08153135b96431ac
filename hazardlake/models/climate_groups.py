"""Cluster weather stations by temperature profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, hypot, lit, struct

from hazardlake.functions.codes import has_temperatures
from hazardlake.plans.observations import TEMPERATURE_COLUMNS, current_observations
from hazardlake.session import checkpoint

MIN_DAYS = 15
# k-means stops once no centroid moves by more than this many degrees. It always converges, so the
# iteration limit that Spark also requires is set to the largest value it accepts.
TOLERANCE = 1e-4
_MAX_ITERATIONS = 2**31 - 1

_FEATURES = ("warmth", "daily_range")
Centroid = tuple[float, ...]


def compute_station_climates(observations: DataFrame) -> DataFrame:
    """Compute each station's ``warmth`` and mean ``daily_range`` from days with complete data.

    Warmth is the mean deviation from the all-station average on the same days, so histories of
    different lengths and seasons are comparable.
    """
    complete_days = current_observations(observations).filter(
        has_temperatures(*TEMPERATURE_COLUMNS)
    )
    day_mean = F.sum("ta_avg").cast("double") / count("*")
    daily_range = F.sum(col("ta_max") - col("ta_min")).cast("double") / count("*")
    return (
        complete_days.join(
            complete_days.groupBy("tm_id").agg(day_mean.alias("day_mean")), "tm_id"
        )
        .groupBy("stn_id")
        .agg(
            # Round so that identical histories give identical points regardless of summation order.
            F.round(avg(col("ta_avg") - col("day_mean")), 12).alias("warmth"),
            daily_range.alias("daily_range"),
            count("*").alias("days"),
        )
        .filter(col("days") >= MIN_DAYS)
        .drop("days")
    )


def _nearest(centroids: list[Centroid]) -> Column:
    def build_candidate(cluster_id: int, centroid: Centroid) -> Column:
        distance = hypot(
            *(col(name) - value for name, value in zip(_FEATURES, centroid))
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("group_no"))

    return array_min(
        array(*(build_candidate(i, centroid) for i, centroid in enumerate(centroids)))
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Replace the centroids of any clusters that k-means left empty with the farthest points."""
    while True:
        nearest = _nearest(centroids)
        farthest = F.max(struct(nearest["distance"], *_FEATURES))
        farthest_by_cluster = dict(
            points.groupBy(nearest["group_no"]).agg(farthest).collect()
        )
        centroids = [
            centroids[cluster_id] for cluster_id in sorted(farthest_by_cluster)
        ]
        distance, *outlier = max(farthest_by_cluster.values())
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids = sorted([*centroids, tuple(outlier)])


def with_climate_group(climates: DataFrame, num_clusters: int) -> DataFrame:
    """Add the k-means cluster as ``group_no``, numbered coldest first. No cluster is empty."""
    points = checkpoint(climates)
    if points.isEmpty():
        return points.withColumn("group_no", lit(0))
    vectors = points.select(array_to_vector(array(*_FEATURES)).alias("features"))
    model = KMeans(k=num_clusters, seed=1, maxIter=_MAX_ITERATIONS, tol=TOLERANCE).fit(
        vectors
    )
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    return points.withColumn(
        "group_no",
        _nearest(_reseed_empty_clusters(points, centroids, num_clusters))["group_no"],
    )
