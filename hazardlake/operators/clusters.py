"""Exact single-linkage clustering of geographic points, without comparing all nearby pairs.

Based on grid-based DBSCAN (Gan and Tao, "DBSCAN revisited", SIGMOD 2015). Cells are small enough
that all points in a cell are linked, so each cell is one graph node regardless of its point count.
Two neighbouring cells are linked if any pair of their points is. Comparing their samples is almost
always conclusive; otherwise both cells are subdivided until the pair is resolved.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    greatest,
    hypot,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from hazardlake.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from hazardlake.functions.periods import timestamp_ntz_literal
from hazardlake.operators import grid
from hazardlake.operators.components import connected_components
from hazardlake.session import checkpoint

# The link radius in cell side lengths. Must exceed the cell diagonal, sqrt(3).
_RADIUS_IN_CELLS = 1.75
# The neighbour search joins on blocks of eight cells per side to bound the candidates per cell.
_BLOCK_BITS = 3
_EDGE_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class LinkCriteria:
    """Criteria for linking two points.

    Linked points are within ``radius_km`` and match on the (non-null) ``same`` columns. If a
    ``time`` column is given, they must also be within ``max_gap``, measured in whole seconds.
    """

    radius_km: float
    same: Sequence[str] = ()
    time: str | None = None
    max_gap: timedelta = timedelta(0)

    @property
    def dimensions(self) -> int:
        """The number of grid axes: three spatial, plus one if ``time`` is set."""
        return 3 if self.time is None else 4

    def point(self) -> Column:
        """Return a struct of the fields that ``links`` compares."""
        if self.time is None:
            return struct("lat", "lon")
        elapsed = col(self.time) - timestamp_ntz_literal(datetime(1970, 1, 1))
        return struct("lat", "lon", elapsed.cast("bigint").alias("second"))

    def position(self) -> Column:
        """Return a row's grid coordinates. In time, a cell spans ``max_gap`` plus one second."""
        chord_km = (
            2 * EARTH_RADIUS_KM * math.sin(self.radius_km / (2 * EARTH_RADIUS_KM))
        )
        axes = [axis * (_RADIUS_IN_CELLS / chord_km) for axis in cartesian_km()]
        if self.time is not None:
            axes.append(self.point()["second"] / (self.max_gap.total_seconds() + 1))
        return array(*axes)

    def links(self, a: Column, b: Column) -> Column:
        """Return whether two points are within the distance and time thresholds."""
        in_radius = distance_km(a, b) <= self.radius_km
        if self.time is None:
            return in_radius
        return (
            F.abs(a["second"] - b["second"]) <= self.max_gap.total_seconds()
        ) & in_radius

    def may_link(self, level: int) -> Column:
        """Return whether ``a_cell`` and ``b_cell`` at ``level`` are close enough for a link."""
        index_pairs = zip(
            grid.split_axes("a_cell", self.dimensions),
            grid.split_axes("b_cell", self.dimensions),
        )
        x, y, z, *time_gap = (
            greatest(F.abs(a - b) - 1, lit(0)) / grid.cells_per_unit(level)
            for a, b in index_pairs
        )
        in_radius = hypot(hypot(x, y), z) <= _RADIUS_IN_CELLS
        return in_radius & (time_gap[0] <= 1) if time_gap else in_radius


def _prefix_columns(cells: DataFrame, prefix: str) -> DataFrame:
    columns = ("cell", "parent", "sample", "crowded")
    return cells.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})


def _find_neighbour_pairs(cells: DataFrame, criteria: LinkCriteria) -> DataFrame:
    """Return the unique candidate pairs of top-level cells that are nearby on every axis."""
    x, y, z, *time = grid.split_axes("cell", criteria.dimensions)
    max_offset = math.ceil(_RADIUS_IN_CELLS)

    def to_block(index: Column) -> Column:
        return shiftright(index, _BLOCK_BITS)

    ranges = [
        (to_block(axis - max_offset), to_block(axis + max_offset)) for axis in (x, y, z)
    ]
    sources = grid.explode_cells(
        cells, "block", ranges + [(t - 1, t + 1) for t in time]
    )
    targets = cells.withColumn("block", array(*map(to_block, (x, y, z)), *time))
    pairs = _prefix_columns(sources.withColumnRenamed("node", "source"), "a").join(
        _prefix_columns(targets.withColumnRenamed("node", "target"), "b"),
        [*criteria.same, "block"],
    )
    return pairs.filter(col("source") < col("target"))


def _subdivide_pairs(
    unresolved: DataFrame, points: DataFrame, criteria: LinkCriteria, level: int
) -> DataFrame:
    """Expand unresolved cell pairs into pairs of their non-empty child cells at ``level``."""
    group_keys = list(criteria.same)
    position = grid.split_axes("position", criteria.dimensions)
    parents = unresolved.select(
        *group_keys, explode(array("a_cell", "b_cell")).alias("parent")
    )
    child_points = (
        points.withColumn("parent", grid.cell_at(position, level - 1))
        .join(parents.distinct(), [*group_keys, "parent"], "left_semi")
        .select(
            *group_keys, "parent", grid.cell_at(position, level).alias("cell"), "point"
        )
        .distinct()
    )
    cells = grid.sample_cells(child_points, [*group_keys, "parent", "cell"], level)
    return (
        unresolved.withColumnsRenamed({"a_cell": "a_parent", "b_cell": "b_parent"})
        .join(_prefix_columns(cells, "a"), [*group_keys, "a_parent"])
        .join(_prefix_columns(cells, "b"), [*group_keys, "b_parent"])
    )


def _find_cell_links(
    cells: DataFrame, points: DataFrame, criteria: LinkCriteria
) -> DataFrame:
    """Return the edges between top-level cells that contain linked points."""
    is_linked = exists(
        "a_sample", lambda a: exists("b_sample", lambda b: criteria.links(a, b))
    )
    pairs = _find_neighbour_pairs(cells, criteria)
    edges_by_level = []
    for level in count():
        evaluated = checkpoint(
            pairs.filter(criteria.may_link(level)).select(
                *criteria.same,
                *_EDGE_COLUMNS,
                "a_cell",
                "b_cell",
                is_linked.alias("linked"),
                (col("a_crowded") | col("b_crowded")).alias("unsure"),
            )
        )
        edges_by_level.append(
            evaluated.filter("linked").select(*_EDGE_COLUMNS).distinct()
        )
        unresolved = evaluated.filter("unsure AND NOT linked")
        if level > 0:
            unresolved = unresolved.join(edges_by_level[-1], _EDGE_COLUMNS, "left_anti")
        if unresolved.isEmpty():
            break
        pairs = _subdivide_pairs(unresolved, points, criteria, level + 1)
    return reduce(DataFrame.union, edges_by_level)


def with_clusters(df: DataFrame, criteria: LinkCriteria) -> DataFrame:
    """Add a ``cluster`` label shared by all rows that are directly or transitively linked.

    Every row must have valid ``lat`` and ``lon`` coordinates.
    """
    cell = grid.cell_at(grid.split_axes("position", criteria.dimensions), 0)
    positioned = df.withColumns(
        {"point": criteria.point(), "position": criteria.position()}
    )
    points = checkpoint(positioned.withColumn("cell", cell))
    cell_keys = [*criteria.same, "cell"]
    # The checkpoint also keeps the generated ids stable if an executor is lost later.
    cells = checkpoint(
        grid.sample_cells(points, cell_keys, 0).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    components = connected_components(_find_cell_links(cells, points, criteria))
    isolated_node = when(isnull("component"), col("node")).alias("lone_cell")
    labels = cells.join(components, "node", "left").select(
        *cell_keys, struct("component", isolated_node).alias("cluster")
    )
    return points.join(labels, cell_keys).select(*df.columns, "cluster")
