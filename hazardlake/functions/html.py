"""Extract table cells from HTML that is not well-formed XML and cannot be queried with XPath."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

_NON_CONTENT_PATTERN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_FIRST_ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|\z)"
_CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</?t[dh]\b|\z)"
_TAG_PATTERN = r"<[^>]*>"


def slice_from_element(page: Column, element_id: str) -> Column:
    """Return the HTML from the given element's opening tag onward; empty if the ID is not found."""
    id_re = re.escape(element_id)
    id_attr_re = rf"""\s(?i:id)\s*=\s*(?:"{id_re}"|'{id_re}'|{id_re}(?=[\s>]))"""
    content = regexp_replace(page, _NON_CONTENT_PATTERN, "")
    return regexp_extract(content, rf"(?s)<\w[^<>]*{id_attr_re}.*", 0)


def extract_leading_element(markup: Column) -> Column:
    """Extract the element at the start of ``markup``, up to its matching closing tag.

    Handles nested elements with the same tag. An unclosed element extends to the end of the input.
    """
    tag = regexp_extract(markup, r"^<(\w+)", 1)
    segments = split(markup, concat(lit("(?i)(?=</?"), tag, lit(r"[\s>])")))

    def scan_segment(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.startswith("</"), -1).otherwise(1)
        is_open = depth > 0
        length = acc["length"] + when(is_open, F.length(segment)).otherwise(0)
        return struct(when(is_open, depth).alias("depth"), length.alias("length"))

    initial_state = struct(lit(0).alias("depth"), lit(0).alias("length"))
    return left(markup, aggregate(segments, initial_state, scan_segment)["length"])


def extract_first_row_cells(markup: Column, section: str) -> Column:
    """Extract cell text, without tags, from the first row of the first ``tbody``/``tfoot``."""
    section_re = (
        rf"(?is)<{section}\b[^>]*>(.*?)(?=</?(?:thead|tbody|tfoot)\b|</table\b|\z)"
    )
    row = regexp_extract(regexp_extract(markup, section_re, 1), _FIRST_ROW_PATTERN, 1)
    cells = regexp_extract_all(row, lit(_CELL_PATTERN), 1)
    return transform(cells, lambda cell: regexp_replace(cell, _TAG_PATTERN, ""))
