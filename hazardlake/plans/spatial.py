"""Spatial proximity reports: storm areas, aftershocks and neighbouring gauges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, struct

from hazardlake.functions.geo import has_valid_coordinates
from hazardlake.operators.clusters import LinkCriteria, with_clusters
from hazardlake.operators.nearest import find_nearest_within_radius, join_within_radius
from hazardlake.plans import rainfall
from hazardlake.plans.readings import READING_KEY

HEAVY_RAIN_MM = 80
STORM_LINK_CRITERIA = LinkCriteria(radius_km=15, same=("obs_date",))
QUAKE_LINK_CRITERIA = LinkCriteria(
    radius_km=20, time="eq_time", max_gap=timedelta(hours=168)
)
NEIGHBOUR_RADIUS_KM = 30
# Distances are clamped to this minimum to cap the inverse distance weights.
MIN_WEIGHTING_DISTANCE_KM = 0.1


def _get_gauge_locations(gauges: DataFrame) -> DataFrame:
    return gauges.filter(has_valid_coordinates()).select("obs_id", "lat", "lon")


def find_storm_areas(readings: DataFrame, rain_gauges: DataFrame) -> DataFrame:
    """Cluster nearby gauges with heavy rain per day, using the minimum gauge ID as cluster ID."""
    heavy_rain = readings.filter(col("rainfall") >= HEAVY_RAIN_MM).select(
        *READING_KEY, "rainfall"
    )
    return (
        with_clusters(
            heavy_rain.join(_get_gauge_locations(rain_gauges), "obs_id"),
            STORM_LINK_CRITERIA,
        )
        .groupBy("obs_date", "cluster")
        .agg(
            F.min("obs_id").alias("cluster_id"),
            count("*").alias("gauge_count"),
            F.max("rainfall").alias("max_rainfall"),
            avg("rainfall").alias("avg_rainfall"),
        )
        .drop("cluster")
    )


def find_quake_sequences(catalog: DataFrame) -> DataFrame:
    """Deduplicate earthquakes and cluster them into sequences by distance and time."""
    event_key = ["eq_time", "lat", "lon"]
    events = (
        catalog.filter(has_valid_coordinates() & col("eq_time").isNotNull())
        .groupBy(*event_key)
        .agg(F.max("magnitude").alias("magnitude"))
    )
    first_event = F.min(struct(*event_key))
    return (
        with_clusters(events, QUAKE_LINK_CRITERIA)
        .groupBy("cluster")
        .agg(
            first_event["eq_time"].alias("first_time"),
            first_event["lat"].alias("lat"),
            first_event["lon"].alias("lon"),
            F.max("eq_time").alias("last_time"),
            count("*").alias("event_count"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .drop("cluster")
    )


def find_nearest_rain_gauges(
    river_gauges: DataFrame, rain_gauges: DataFrame
) -> DataFrame:
    """Find each river gauge's nearest rain gauge within the radius, if any, regardless of basin."""
    nearest = find_nearest_within_radius(
        _get_gauge_locations(river_gauges),
        _get_gauge_locations(rain_gauges),
        "obs_id",
        NEIGHBOUR_RADIUS_KM,
    )
    return nearest.withColumnRenamed("nearest_id", "rain_obs_id")


def impute_missing_rainfall(readings: DataFrame, rain_gauges: DataFrame) -> DataFrame:
    """Return an inverse distance weighted estimate and a donor count for each missing reading.

    Donors are gauges within the radius that have a value that day. Co-located gauges are
    pre-aggregated before the spatial join, which is keyed by day.
    """
    locations = _get_gauge_locations(rain_gauges)
    location_day_key = ["obs_date", "lat", "lon"]
    gaps = rainfall.find_missing_days(readings).join(locations, "obs_id", "left")
    donors = (
        readings.dropna(subset=["rainfall"])
        .join(locations, "obs_id")
        .groupBy(*location_day_key)
        .agg(count("*").alias("gauges"), F.sum("rainfall").alias("total"))
    )
    targets = gaps.select(*location_day_key).dropna().distinct()
    weight = greatest("distance_km", lit(MIN_WEIGHTING_DISTANCE_KM)) ** -2
    weighted_mean = F.sum(weight * col("total")) / F.sum(weight * col("gauges"))
    estimates = (
        join_within_radius(targets, donors, ["obs_date"], NEIGHBOUR_RADIUS_KM)
        .groupBy(*location_day_key)
        .agg(
            F.sum("gauges").alias("donor_count"),
            weighted_mean.alias("estimated_rainfall"),
        )
    )
    imputed = gaps.join(estimates, location_day_key, "left").fillna({"donor_count": 0})
    return imputed.select(*READING_KEY, "donor_count", "estimated_rainfall")
