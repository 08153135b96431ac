"""Parsers for the XML feeds, producing one row per repeated element. All fields are optional."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, from_xml, lit

from hazardlake.functions.codes import FIRE_PROVINCE_NAMES, replace_values
from hazardlake.functions.parsing import to_date, to_double, to_int, to_text, to_time
from hazardlake.sources.records import (
    FieldMapping,
    array_at,
    record_schema,
    explode_typed_records,
)
from hazardlake.sources.responses import strip_xml_bom

# Paths to the repeated elements, relative to the root.
NOTICE_PATH = ("notices", "info")
ITEM_PATH = ("body", "items", "item")

EARTHQUAKE_FIELDS: FieldMapping = {
    "place": ("eqPt", to_text),
    "lat": ("eqLt", to_double),
    "lon": ("eqLn", to_double),
    "magnitude": ("magMl", to_double),
    "intensity": ("jdLoc", to_text),
    "eq_time": ("eqDate", partial(to_time, layout="yyyyMMddHHmmss")),
    "issued_at": ("tmIssue", to_time),
}
DROUGHT_INDEX_FIELDS: FieldMapping = {
    "anldt": ("anldt", to_date),
    "anlrst": ("anlrst", to_text),
    "anlval": ("anlval", to_double),
    "index_kind": ("dv", to_text),
    "hjdcd": ("hjdcd", to_text),
}
FIRE_INDEX_FIELDS: FieldMapping = {
    "sigucode": ("sigucode", to_text),
    "analdate": ("analdate", partial(to_time, layout="yyyy-MM-dd HH")),
    "doname": (
        "doname",
        lambda name: replace_values(to_text(name), FIRE_PROVINCE_NAMES),
    ),
    "upplocalcd": ("upplocalcd", to_text),
    "sigun": ("sigun", to_text),
    "maxi": ("maxi", to_int),
    "meanavg": ("meanavg", to_int),
    "mini": ("mini", to_int),
}


def _parse_elements(path: Sequence[str], fields: FieldMapping) -> Column:
    parse = partial(
        from_xml, strip_xml_bom(col("body")), options={"excludeAttribute": "true"}
    )
    return array_at(parse, path, record_schema(fields))


def _parse_records(
    responses: DataFrame, path: Sequence[str], fields: FieldMapping
) -> DataFrame:
    return explode_typed_records(responses, _parse_elements(path, fields), fields)


def may_contain_text(text: str) -> Column:
    """Return a prefilter that is false only if no element contains plain ``text``, even escaped."""
    body = col("body")
    return body.contains(text) | body.contains("&#") | body.contains("<!")


def earthquakes(responses: DataFrame) -> DataFrame:
    """Parse earthquake events, including those with no fields."""
    return _parse_records(responses, NOTICE_PATH, EARTHQUAKE_FIELDS)


def earthquake_count() -> Column:
    """Count the events in an earthquake list, returning 0 if there are none."""
    events = _parse_elements(NOTICE_PATH, EARTHQUAKE_FIELDS)
    return coalesce(array_size(events), lit(0)).cast("bigint")


def parse_drought_indices(responses: DataFrame) -> DataFrame:
    """Parse standardised precipitation index values for all index types, per area and day."""
    return _parse_records(responses, ITEM_PATH, DROUGHT_INDEX_FIELDS)


def parse_fire_indices(responses: DataFrame) -> DataFrame:
    """Parse the forest fire risk per district and normalise province names."""
    return _parse_records(responses, ITEM_PATH, FIRE_INDEX_FIELDS)
