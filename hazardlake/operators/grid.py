"""Hierarchical cubic grid index used by the spatial operators to find candidates.

A cell is an array of integer indices, one per axis. A point belongs to one cell at every level, and
each level splits its parent cells into four along every axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
)

from hazardlake.operators.keyed import top_per_key

BITS_PER_LEVEL = 2
# Last-level cells are a billionth as wide as top-level cells, well below a millimetre. They are
# never subdivided and are compared point by point regardless of their point count.
LAST_LEVEL = 15
# Cells with fewer points than this are compared point by point; other cells are subdivided.
SAMPLE_SIZE = 48


def cells_per_unit(level: int) -> int:
    """Return the number of cells at ``level`` along one side of a top-level cell."""
    return 1 << (BITS_PER_LEVEL * level)


def split_axes(array_col: str, dimensions: int) -> list[Column]:
    """Split a cell or position array into one column per axis."""
    return [col(array_col)[axis] for axis in range(dimensions)]


def cell_at(position: Sequence[Column], level: int) -> Column:
    """Return the cell at ``level`` containing ``position``, given in top-level cell units."""
    return array(*(floor(axis * cells_per_unit(level)) for axis in position))


def explode_cells(
    df: DataFrame, output_col: str, ranges: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode each row into one row per cell within the inclusive per-axis index ``ranges``."""
    axes = [f"_axis_{n}" for n in range(len(ranges))]
    for axis, (first, last) in zip(axes, ranges):
        df = df.withColumn(axis, explode(sequence(first, last)))
    return df.withColumn(output_col, array(*axes)).drop(*axes)


def sample_cells(points: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Return one row per cell (``keys``) with a sorted ``sample`` of its smallest ``point`` values.

    ``crowded`` flags cells whose sample may be truncated. Each input task shuffles at most one
    sample per cell, however dense the cell is. At the last level every point gets its own row and
    sample, so nothing is truncated and every search terminates with an exact result.
    """
    if level == LAST_LEVEL:
        return points.select(
            *keys, array("point").alias("sample"), lit(False).alias("crowded")
        )
    return (
        top_per_key(points, keys, ["point"], SAMPLE_SIZE, "_place")
        .groupBy(*keys)
        .agg(sort_array(collect_list("point")).alias("sample"))
        .withColumn("crowded", size("sample") == SAMPLE_SIZE)
    )
