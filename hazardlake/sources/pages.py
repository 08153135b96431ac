"""Parsers for annual statistics that are only published as HTML tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, get, lit

from hazardlake.functions.html import (
    extract_first_row_cells,
    slice_from_element,
    extract_leading_element,
)
from hazardlake.functions.parsing import to_long

# IDs of the HTML elements that contain the two tables.
DUST_TABLE_ID = "pm10-stat"
FIRE_TAB_ID = "Tab02"
# Cells summed for the annual dust total (1-based, inclusive): January to November.
DUST_CELL_RANGE = (2, 12)


def _extract_cells(element_id: str, section: str) -> Column:
    return extract_first_row_cells(
        extract_leading_element(slice_from_element(col("body"), element_id)), section
    )


def parse_dust_days(cell_range: tuple[int, int] = DUST_CELL_RANGE) -> Column:
    """Sum the integers in ``cell_range`` of the latest year's row, defaulting to 0."""
    first, last = cell_range
    if not 1 <= first <= last:
        raise ValueError(f"not a range of cells counted from 1: {cell_range}")
    month_cells = F.slice(
        _extract_cells(DUST_TABLE_ID, "tbody"), first, last - first + 1
    )
    zero = lit(0).cast("bigint")
    return aggregate(
        month_cells, zero, lambda acc, cell: acc + coalesce(to_long(cell), zero)
    )


def parse_fire_total() -> Column:
    """Parse the annual forest fire count from the table footer, or return null if it is missing."""
    return to_long(get(_extract_cells(FIRE_TAB_ID, "tfoot"), 1))
