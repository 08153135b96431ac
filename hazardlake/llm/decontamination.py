"""Detect benchmark items in documents, including variants with other numbers, names or units.

Items and documents are canonicalized into templates, and their windows are hash-joined. Windows
that agree at the same relative offset form a match. A match is kept if it is long enough and its
slots are consistent, meaning that slot values map one-to-one between the item and the document. The
plain lowercased words are joined in the same way, so verbatim copies are found regardless of case
and punctuation.

The corpus is read once and its texts are never shuffled: a size-bounded bitmap of the benchmark's
windows filters out most non-matching windows within each task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from hazardlake.llm.arrays import lengths_to_offsets
from hazardlake.llm.frames import (
    Batches,
    Output,
    list_column,
    map_partitions,
    deduplicate_by_key,
    iter_text_chunks,
    select_texts,
    exclude_by_ids,
)
from hazardlake.llm.templates import Tokens, tokenize_literal_and_template
from hazardlake.llm.words import ngrams
from hazardlake.operators.skew import lookup_join
from hazardlake.session import checkpoint

# Items with fewer tokens are too short to indicate contamination.
MIN_ITEM_TOKENS = 5
# A window made up almost entirely of placeholders would match any table of names and numbers.
MIN_LITERALS = 3
# Log2 of the maximum bitmap size in bits (32 MB). A fuller bitmap gives more false positives.
MAX_BITMAP_BITS = 28

_WINDOW_SCHEMA = """doc_id bigint, hash bigint, verbatim boolean, position bigint, size bigint,
    tokens bigint, slots array<bigint>"""


def _extract_windows(
    ids: pa.Array,
    tokens: Tokens,
    verbatim: bool,
    size: int,
    hash_filter: Callable | None,
) -> Sequence:
    hashes, offsets = ngrams(tokens.symbols, tokens.offsets, size)
    candidates = (
        np.arange(len(hashes))
        if hash_filter is None
        else np.flatnonzero(hash_filter(hashes))
    )
    rows = np.searchsorted(offsets, candidates, side="right") - 1
    token_indices = (tokens.offsets[rows] + candidates - offsets[rows])[
        :, None
    ] + np.arange(size)
    is_valid = size - tokens.is_slot[token_indices].sum(axis=1) >= MIN_LITERALS
    candidates = candidates[is_valid]
    rows = rows[is_valid]
    token_indices = token_indices[is_valid]
    is_slot = tokens.is_slot[token_indices]
    return (
        ids.take(rows),
        hashes[candidates].view(np.int64),
        np.full(len(rows), verbatim),
        candidates - offsets[rows],
        np.full(len(rows), size),
        np.diff(tokens.offsets)[rows],
        list_column(
            lengths_to_offsets(is_slot.sum(axis=1)),
            tokens.values[token_indices][is_slot].view(np.int64),
        ),
    )


def _windows(
    texts: DataFrame, sizes: Sequence[int], hash_filter: Callable | None = None
) -> DataFrame:
    """Return the literal and template windows of the given sizes that pass ``hash_filter``, if any."""

    def generate_windows(batches: Batches) -> Output:
        for chunk in iter_text_chunks(batches):
            for verbatim, tokens in zip(
                (True, False), tokenize_literal_and_template(chunk["text"])
            ):
                for size in sizes:
                    yield _extract_windows(
                        chunk["doc_id"], tokens, verbatim, size, hash_filter
                    )

    return map_partitions(texts, generate_windows, _WINDOW_SCHEMA)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the windows of each distinct item. A short item forms one window of its own length."""
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    items = items.groupBy("text").agg(F.min("doc_id").alias("item_id"))
    items = checkpoint(items.withColumn("doc_id", monotonically_increasing_id()))
    windows = _windows(items, range(MIN_ITEM_TOKENS, window_size + 1))
    windows = windows.filter(col("size") == least("tokens", lit(window_size)))
    renames = {name: f"item_{name}" for name in ("position", "tokens", "slots")} | {
        "doc_id": "item"
    }
    return checkpoint(
        windows.join(items.drop("text"), "doc_id").withColumnsRenamed(renames)
    )


def _build_bitmap_filter(
    windows: DataFrame, num_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test for the window hashes, with few false positives and no false negatives."""
    bits = min(num_windows.bit_length() + 10, MAX_BITMAP_BITS)
    bit_positions = windows.select(shiftrightunsigned("hash", 64 - bits).alias("place"))
    word_index = shiftright("place", 6)
    mask = expr("shiftleft(1L, cast(place % 64 as int))")
    word_indices, masks = (
        bit_positions.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    )
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitmap = windows.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_position = (hashes >> (64 - bits)).view(np.int64)
        return (broadcast_bitmap.value[bit_position >> 6] >> (bit_position & 63)) & 1

    return might_contain


def _count_covered_tokens(positions: Column, size: Column) -> Column:
    """Count the tokens covered by the union of the windows at the given sorted positions."""
    next_positions = F.slice(positions, 2, F.size(positions))
    lengths = zip_with(
        positions, next_positions, lambda pos, next_pos: least(next_pos - pos, size)
    )
    return aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _slot_consistency_score(slot_pairs: Column) -> Column:
    """Return 1 if the distinct slot value pairs map one-to-one; each conflict lowers the score."""
    distinct_counts = (
        F.size(array_distinct(slot_pairs[side])) for side in ("item_slots", "slots")
    )
    return coalesce(try_divide(least(*distinct_counts), F.size(slot_pairs)), lit(1.0))


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Find every match in ``docs`` of at least ``min_tokens`` of an item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text``. Each output row has ``doc_id``, ``item_id``,
    ``verbatim`` (false for a template match; an exact copy matches both ways), the token
    ``position`` in the document, ``matched_tokens`` out of ``item_tokens``, and ``slot_consistency``.

    Texts are not truncated. Null texts, empty texts and items under five tokens never match. Items
    are deduplicated by text, keeping the smallest ID. Documents with a null ID are skipped, and those
    sharing an ID are deduplicated, keeping the greatest text. Other columns are ignored, and empty
    inputs produce no rows.
    """
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"a window has at least {MIN_ITEM_TOKENS} tokens")
    item_windows = _build_benchmark_windows(benchmark, window)
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    hash_filter = _build_bitmap_filter(item_windows, sum(counts_by_size.values()))
    doc_windows = checkpoint(
        _windows(
            deduplicate_by_key(select_texts(docs)), sorted(counts_by_size), hash_filter
        )
    )
    slot_pairs = array_distinct(
        flatten(collect_list(arrays_zip("item_slots", "slots")))
    )
    return checkpoint(
        lookup_join(
            doc_windows,
            item_windows,
            ["hash", "verbatim", "size"],
            ["doc_id", "position"],
        )
        .withColumn("shift", col("position") - col("item_position"))
        .groupBy(
            "doc_id", "item", "item_id", "item_tokens", "verbatim", "size", "shift"
        )
        .agg(
            sort_array(collect_list("position")).alias("positions"),
            slot_pairs.alias("pairs"),
        )
        .select(
            "doc_id",
            "item_id",
            "verbatim",
            array_min("positions").alias("position"),
            _count_covered_tokens(col("positions"), col("size")).alias(
                "matched_tokens"
            ),
            "item_tokens",
            _slot_consistency_score(col("pairs")).alias("slot_consistency"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(min_tokens)))
        .filter(col("slot_consistency") >= min_consistency)
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the longest match per ``doc_id``, preferring verbatim ones."""
    best_match = F.max(struct("verbatim", "matched_tokens", "item_id")).alias("best")
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(
        matches.groupBy("doc_id").agg(best_match), "doc_id", "left"
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("best.matched_tokens", lit(0)).alias("matched_tokens"),
        "best.item_id",
        "best.verbatim",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents that have no match, deduplicated by ID and with all their columns."""
    return exclude_by_ids(deduplicate_by_key(docs), matches)
