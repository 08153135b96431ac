"""Spatial features for the river models, derived from each gauge's surroundings.

The registers do not map rain gauges to rivers, so locations are bucketed into grid tiles. Gauges
are joined through one aggregate per tile and day, regardless of how many a tile contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from hazardlake.functions.geo import has_valid_coordinates

TILE_DEGREES = 0.5
# Weight of values from the eight adjacent tiles in a mean, relative to the gauge's own tile.
ADJACENT_WEIGHT = 0.02

_TILES_PER_ROW = int(720 / TILE_DEGREES)
_NEIGHBOUR_TILE_OFFSETS = [
    row * _TILES_PER_ROW + column for row in (-1, 0, 1) for column in (-1, 0, 1)
]


def _assign_tiles(gauges: DataFrame) -> DataFrame:
    row, column = (floor(col(name) / TILE_DEGREES) for name in ("lat", "lon"))
    tile = when(has_valid_coordinates(), row * _TILES_PER_ROW + column)
    return gauges.select("obs_id", tile.alias("tile"))


def _average_rain_by_tile(rainfall: DataFrame, rain_gauges: DataFrame) -> DataFrame:
    by_tile = rainfall.join(_assign_tiles(rain_gauges), "obs_id").groupBy(
        "tile", "obs_date"
    )
    return by_tile.agg(avg("rainfall").alias("rain"))


def _build_level_history(levels: DataFrame, river_gauges: DataFrame) -> DataFrame:
    history_window = Window.partitionBy("obs_id").orderBy("obs_date")
    is_consecutive_day = datediff("obs_date", lag("obs_date").over(history_window)) == 1
    level_lag1, level_lag2 = (
        lag("water_level", offset).over(history_window) for offset in (1, 2)
    )
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    readings = levels.dropna(subset=["water_level"]).join(
        _assign_tiles(river_gauges), "obs_id"
    )
    return readings.select(
        "obs_id",
        "obs_date",
        "tile",
        "water_level",
        when(is_consecutive_day, level_lag1).alias("previous_level"),
        coalesce(level_lag2, level_lag1).alias("earlier_level"),
        avg("water_level").over(preceding_window).alias("usual_level"),
    )


def build_daily_level_features(
    levels: DataFrame,
    river_gauges: DataFrame,
    rainfall: DataFrame,
    rain_gauges: DataFrame,
) -> DataFrame:
    """Return one row per river gauge and day with a level, with features as of the previous day.

    ``previous_level`` is the previous calendar day's level, or null. ``earlier_level`` is the reading
    before that, ``usual_level`` is the mean of all prior readings, and ``rain_before`` is the tile's
    mean rainfall on the previous day. ``tile`` is null for gauges without valid coordinates.
    """
    lagged_rain = _average_rain_by_tile(rainfall, rain_gauges).select(
        "tile",
        date_add("obs_date", 1).alias("obs_date"),
        col("rain").alias("rain_before"),
    )
    features = _build_level_history(levels, river_gauges).join(
        lagged_rain, ["tile", "obs_date"], "left"
    )
    return features.fillna({"rain_before": 0.0})


def with_neighbourhood_features(
    levels: DataFrame,
    river_gauges: DataFrame,
    rainfall: DataFrame,
    rain_gauges: DataFrame,
) -> DataFrame:
    """Return each level with its daily ``rise`` and aggregates over its own and adjacent tiles.

    ``rain_before`` and ``neighbour_rise`` are weighted means of the previous day's rainfall and of
    the other gauges' rises. ``heaviest_rain`` (over that day and the previous two) and
    ``greatest_rise`` are maxima across the tiles. All four are added in a single join.
    """
    rise = col("rise")
    delay = col("delay")
    rain = col("rain")
    readings = _build_level_history(levels, river_gauges).withColumn(
        "rise", col("water_level") - col("previous_level")
    )
    tile_rises = readings.groupBy("tile", "obs_date").agg(
        F.sum(rise).alias("sum"), count(rise).alias("n")
    )
    lagged_rain = _average_rain_by_tile(rainfall, rain_gauges).withColumn(
        "delay", explode(lit([0, 1, 2]))
    )
    lagged_rain = lagged_rain.withColumn("obs_date", date_add("obs_date", delay))
    is_adjacent = col("step") != 0
    weight = when(is_adjacent, ADJACENT_WEIGHT).otherwise(1.0)
    rain_weight = when((delay == 1) & rain.isNotNull(), weight)
    neighbourhood_stats = (
        tile_rises.unionByName(lagged_rain, allowMissingColumns=True)
        .withColumn("step", explode(lit(_NEIGHBOUR_TILE_OFFSETS)))
        .groupBy((col("tile") + col("step")).alias("tile"), "obs_date")
        .agg(
            (F.sum(rain_weight * rain) / F.sum(rain_weight)).alias("rain_before"),
            F.max(rain).alias("heaviest_rain"),
            F.sum(weight * col("sum")).alias("total"),
            F.sum(weight * col("n")).alias("count"),
            F.max(when(is_adjacent, try_divide("sum", "n"))).alias("adjacent_rise"),
        )
    )
    own_rise = coalesce(rise, lit(0.0))
    own_count = rise.isNotNull().cast("int")
    neighbour_rise = try_divide(col("total") - own_rise, col("count") - own_count)
    features = {
        "rain_before": col("rain_before"),
        "heaviest_rain": col("heaviest_rain"),
        "neighbour_rise": neighbour_rise,
        "greatest_rise": greatest(neighbour_rise, "adjacent_rise"),
    }
    joined = readings.join(
        neighbourhood_stats, ["tile", "obs_date"], "left"
    ).withColumns(features)
    return joined.select("obs_id", "obs_date", "water_level", rise, *features).fillna(
        0.0, [*features]
    )
