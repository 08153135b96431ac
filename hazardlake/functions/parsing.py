"""Parse feed strings into typed values. Missing, empty or malformed input becomes null."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    ltrim,
    nullif,
    split,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

ASCII_SPACE = " \t\n\x0b\x0c\r"

_INTEGER_PATTERN = r"^\s*[+-]?\d+(\.0*)?\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
_FLOAT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_DMS_PATTERN = r"^\s*\d+-\d+-\d+\s*\z"
_TIME_PART_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def to_text(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return empty_to_null(strip(text))


def first_word(text: Column | str) -> Column:
    """Return the substring before the first space; empty if the string starts with a space."""
    return substring_index(text, " ", 1)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def _extract_integer_digits(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1))


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``2.0``."""
    return _extract_integer_digits(text).try_cast("int")


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms such as ``2.0``."""
    return _extract_integer_digits(text).try_cast("bigint")


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal in plain notation, rounding half up to ``scale`` places."""
    return when(text.rlike(_DECIMAL_PATTERN), text).try_cast(
        f"decimal({precision},{scale})"
    )


def to_double(text: Column) -> Column:
    """Parse a double in plain decimal notation."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def json_number(text: Column) -> Column:
    """Parse a JSON number as a double. Unlike ``to_double``, this accepts scientific notation."""
    return finite_or_null(when(text.rlike(_FLOAT_PATTERN), text).try_cast("double"))


def to_degrees(text: Column) -> Column:
    """Convert a ``degrees-minutes-seconds`` string of three integers to decimal degrees."""
    parts = split(text, "-")
    degrees, minutes, seconds = (get(parts, i).try_cast("double") for i in range(3))
    return when(text.rlike(_DMS_PATTERN), degrees + minutes / 60 + seconds / 3600)


def to_time(text: Column, layout: str = "yyyyMMddHHmm") -> Column:
    """Strictly parse a ``timestamp_ntz``; fields in ``layout`` must be ordered from the year down.

    The timestamp is built from its components because ``try_to_timestamp`` would shift values that
    fall in a daylight saving gap in the session time zone.
    """
    pattern = re.sub("[yMdHms]", r"\\d", layout.replace("ss", "[0-5]s"))
    trimmed = ltrim(text, lit(ASCII_SPACE))
    parts = [
        trimmed.substr(match.start() + 1, len(match[0])).try_cast("int")
        for match in _TIME_PART_PATTERN.finditer(layout)
    ]
    parts += [lit(0)] * (6 - len(parts))
    return when(text.rlike(rf"^\s*{pattern}\s*\z"), try_make_timestamp_ntz(*parts))


def to_date(text: Column, layout: str = "yyyyMMdd") -> Column:
    """Strictly parse a date in the ``layout`` format."""
    return to_time(text, layout).cast("date")
