"""Column expressions for the ChatML template, with lossless escaping.

A turn consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every
control string begins with ``<|``, so escaping adds a backslash between any ``<`` and ``|`` separated
by zero or more backslashes. This prevents a text from closing its turn or opening another.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
)

from hazardlake.llm.frames import map_texts

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_control_strings(text: Column) -> Column:
    """Escape anything in ``text`` that could be parsed as a control string."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Reverse ``escape_control_strings`` to recover the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_turn_header(role: Column) -> Column:
    """Build a turn's header. The role is percent-encoded, which leaves plain words unchanged."""
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescaped(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Recover the ``turns`` and the unescaped ``loss_texts`` from ``text`` and ``loss_spans``.

    ``tree_id``, ``leaf_id`` and ``text`` are passed through unchanged.
    """

    # Slice in Python: Spark scans the text to find a code point, which is quadratic over all spans.
    def extract_loss_texts(chunk: pa.RecordBatch) -> Sequence:
        loss_texts = [
            [text[span["start"] : span["end"]] for span in spans]
            for text, spans in zip(
                chunk["text"].to_pylist(), chunk["loss_spans"].to_pylist()
            )
        ]
        return *chunk.columns[:3], loss_texts

    passthrough_cols = ["tree_id", "leaf_id", "text"]
    schema = "tree_id bigint, leaf_id bigint, text string, masked array<string>"
    return map_texts(
        conversations.select(*passthrough_cols, "loss_spans"),
        extract_loss_texts,
        schema,
    ).select(
        *passthrough_cols,
        parse_turns(col("text")).alias("turns"),
        transform("masked", unescaped).alias("loss_texts"),
    )
