"""Helpers shared by the JSON and XML parsers to convert arrays of raw records into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct

from hazardlake.sources.responses import LINEAGE_COLUMNS, ORIGIN_COLUMNS

# Maps each output column to its source field and the function that converts it.
FieldMapping = Mapping[str, tuple[str, Callable[[Column], Column]]]


def record_schema(fields: FieldMapping) -> str:
    """Build the DDL struct type for a record, with every field declared as a string."""
    return "struct<{}>".format(
        ", ".join(f"`{field}` string" for field, _ in fields.values())
    )


def array_at(
    parse: Callable[[str], Column], path: Sequence[str], element_type: str
) -> Column:
    """Extract the nested array at ``path``. ``parse`` takes a schema and parses the body."""
    schema = f"array<{element_type}>"
    for name in reversed(path):
        schema = f"struct<{name}: {schema}>"
    return reduce(getitem, path, parse(schema))


def typed_columns(record: Column, fields: FieldMapping) -> list[Column]:
    """Convert a record's source fields to typed output columns."""
    return [
        convert(record[field]).alias(name) for name, (field, convert) in fields.items()
    ]


def with_pushdown_barrier(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so downstream filters do not parse them again.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push through a generator, so add one that leaves the values unchanged.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns))))


def explode_typed_records(
    responses: DataFrame, records: Column, fields: FieldMapping
) -> DataFrame:
    """Explode the non-null elements of ``records`` into typed rows with lineage columns."""
    record = col("record")
    typed_df = (
        responses.select(*ORIGIN_COLUMNS, posexplode(records).alias("pos", "record"))
        .filter(record.isNotNull())
        .select(*LINEAGE_COLUMNS, *typed_columns(record, fields))
    )
    return with_pushdown_barrier(typed_df, fields)
