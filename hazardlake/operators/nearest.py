"""Exact geospatial radius joins and branch-and-bound nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from hazardlake.functions.geo import chord_to_arc_km, cartesian_km, distance_km
from hazardlake.operators import grid
from hazardlake.operators.keyed import force_sort_merge_join
from hazardlake.session import checkpoint

# Distances are rounded to the nearest metre before comparison.
DISTANCE_DECIMALS = 3
_STEP_KM = 10.0**-DISTANCE_DECIMALS
# Subtracted from lower bounds so they remain valid despite floating-point error.
_TOLERANCE_KM = 1e-9


def _candidate_struct(distance: Column, site: Column) -> Column:
    """Build a candidate struct that sorts by rounded distance, then by site id."""
    return struct(
        F.round(distance, DISTANCE_DECIMALS).alias("distance_km"),
        site["id"].alias("nearest_id"),
    )


def _distance_to_cell(cell_size_km: float, level: int) -> Column:
    """Return a lower bound on the distance from ``position`` to any site in ``cell``."""
    scale = grid.cells_per_unit(level)
    gaps = (
        greatest(index - axis * scale, axis * scale - index - 1, lit(0.0))
        for axis, index in zip(
            grid.split_axes("position", 3), grid.split_axes("cell", 3)
        )
    )
    return chord_to_arc_km(reduce(hypot, gaps) * (cell_size_km / scale)) - _TOLERANCE_KM


def _evaluate_visited_cells(
    query_cells: DataFrame, query_cols: list[str], cell_size_km: float, level: int
) -> DataFrame:
    """Return each query point's ``best`` match so far and the ``open`` cells left to search."""
    min_distance = _distance_to_cell(cell_size_km, level)
    best = col("best")
    in_range = min_distance <= least(best["distance_km"] + _STEP_KM, lit(cell_size_km))
    candidates = transform(
        "sample", lambda site: _candidate_struct(distance_km(col("place"), site), site)
    )
    # The sample holds the cell's smallest ids, so every unsampled site sorts after this bound.
    lower_bound = _candidate_struct(min_distance, try_element_at("sample", lit(-1)))
    unexplored = when(
        in_range & col("crowded"), struct("cell", lower_bound.alias("bound"))
    )
    return (
        query_cells.groupBy(*query_cols)
        .agg(
            F.min(least(when(in_range, array_min(candidates)), best)).alias("best"),
            collect_list(unexplored).alias("open"),
        )
        .withColumn("open", F.filter("open", lambda cell: cell["bound"] < best)["cell"])
    )


def find_nearest_within_radius(
    queries: DataFrame, sites: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Return ``key``, ``nearest_id`` and ``distance_km`` for each query point with a site in range.

    Both inputs must have a unique bigint ``key`` and valid ``lat`` and ``lon`` coordinates. Ties
    on distance are broken by the smallest site key.

    Each query point is compared with the samples of its surrounding cells. A dense cell is
    subdivided only while an unsampled site could still beat the best match, so dense areas cost a
    few extra levels rather than a cross join of query points and sites.
    """
    cell_size_km = radius_km + _STEP_KM
    position = array(*(axis / cell_size_km for axis in cartesian_km())).alias(
        "position"
    )
    axes = grid.split_axes("position", 3)
    query_cols = [key, "place", "position"]
    unique_sites = (
        sites.groupBy("lat", "lon")
        .agg(F.min(key).alias("id"))
        .select(position, struct("id", "lat", "lon").alias("point"))
    )
    initial_best = (
        lit(None).cast("struct<distance_km: double, nearest_id: bigint>").alias("best")
    )
    query_cells = grid.explode_cells(
        queries.select(
            key, struct("lat", "lon").alias("place"), position, initial_best
        ),
        "cell",
        [(floor(axis) - 1, floor(axis) + 1) for axis in axes],
    ).join(
        grid.sample_cells(
            unique_sites.withColumn("cell", grid.cell_at(axes, 0)), ["cell"], 0
        ),
        "cell",
    )

    resolved = []
    for level in count():
        state = checkpoint(
            _evaluate_visited_cells(query_cells, query_cols, cell_size_km, level)
        )
        frontier = state.select(*query_cols, "best", explode("open").alias("parent"))
        if frontier.isEmpty():
            resolved.append(state)
            break
        resolved.append(state.filter(size("open") == 0))
        frontier_sites = unique_sites.withColumns(
            {"parent": grid.cell_at(axes, level), "cell": grid.cell_at(axes, level + 1)}
        ).join(frontier.select("parent").distinct(), "parent", "left_semi")
        query_cells = frontier.join(
            grid.sample_cells(frontier_sites, ["parent", "cell"], level + 1), "parent"
        )
    return (
        reduce(DataFrame.union, resolved)
        .select(key, "best.nearest_id", "best.distance_km")
        .filter(col("distance_km") <= radius_km)
    )


def join_within_radius(
    queries: DataFrame, sites: DataFrame, join_keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Join query points on ``join_keys`` to all sites within ``radius_km``, adding ``distance_km``.

    Both inputs must have valid ``lat`` and ``lon`` coordinates; the result keeps the query point's.
    Cells are as wide as the search diameter, so each query point is replicated to eight cells and
    each site is assigned to one.
    """
    axes = [axis / (2 * (radius_km + _STEP_KM)) for axis in cartesian_km()]
    ranges = [(floor(axis - 0.5), floor(axis + 0.5)) for axis in axes]
    coords = struct("lat", "lon")
    indexed_sites = sites.withColumns(
        {"cell": grid.cell_at(axes, 0), "site": coords}
    ).drop("lat", "lon")
    return (
        grid.explode_cells(queries, "cell", ranges)
        .join(force_sort_merge_join(indexed_sites), [*join_keys, "cell"])
        .withColumn(
            "distance_km", F.round(distance_km(coords, col("site")), DISTANCE_DECIMALS)
        )
        .filter(col("distance_km") <= radius_km)
        .drop("cell", "site")
    )
