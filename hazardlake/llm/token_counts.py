"""Exact token statistics for a corpus, computed from a histogram of encoded document lengths.

The corpus is encoded once and only (length, count) pairs are shuffled. ``k`` distinct lengths need
at least ``k (k - 1) / 2`` tokens, so the histogram grows at most with the square root of the corpus
size. Totals, quantiles and the effect of any context limit are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    transform,
    when,
)

from hazardlake.llm.encoding import Encoder
from hazardlake.llm.frames import map_texts, select_texts
from hazardlake.session import checkpoint

# Suffix sums are computed within blocks of this many lengths, and then over one row per block.
LENGTHS_PER_BLOCK = 4096


def compute_length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the ``documents`` of each encoded ``length``.

    All rows are counted, including duplicates and null IDs. Null and empty texts have length 0,
    long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def count_lengths(chunk: pa.RecordBatch) -> Sequence:
        _, offsets = encoder.encode(chunk["text"])
        return np.unique(np.diff(offsets), return_counts=True)

    partial_counts = map_texts(
        select_texts(docs).select("text"),
        count_lengths,
        "length bigint, documents bigint",
    )
    return checkpoint(
        partial_counts.groupBy("length").agg(F.sum("documents").alias("documents"))
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics, treating each length as the context limit.

    ``longer_documents`` and ``longer_tokens`` are the suffix sums, ``truncated_tokens`` is the token
    count remaining after truncation, and ``quantile`` is the fraction of documents that fit.
    ``shorter_length`` is the next smaller observed length. Every row includes both corpus totals.
    """
    bins = histogram.select(
        "length",
        "documents",
        (col("length") * col("documents")).alias("tokens"),
        floor(col("length") / LENGTHS_PER_BLOCK).alias("block"),
    )
    block_window = Window.partitionBy(lit(0)).orderBy(desc("block"))
    global_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length_window = Window.partitionBy("block").orderBy(desc("length"))

    def sum_preceding(name: str, window: Window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    measures = ("documents", "tokens")
    block_sums = (
        bins.groupBy("block")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("length").alias("longest"),
        )
        .select(
            "block",
            lead("longest").over(block_window).alias("longest_below"),
            *(
                sum_preceding(name, block_window).alias(f"carried_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(global_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    suffix_sums = {
        name: sum_preceding(name, length_window) + col(f"carried_{name}")
        for name in measures
    }
    dropped_tokens = suffix_sums["tokens"] - col("length") * suffix_sums["documents"]
    docs_within_limit = col("total_documents") - suffix_sums["documents"]
    return bins.join(block_sums, "block").select(
        "length",
        *measures,
        coalesce(lead("length").over(length_window), "longest_below").alias(
            "shorter_length"
        ),
        *(total.alias(f"longer_{name}") for name, total in suffix_sums.items()),
        (col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        (docs_within_limit / col("total_documents")).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def _quantiles_at_length(probabilities: Sequence[float]) -> Column:
    """Return the probabilities whose nearest-rank quantile is this row's length."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("quantiles lie between 0 and 1")
    last_rank = col("total_documents") - col("longer_documents")

    def is_in_bin(probability: Column) -> Column:
        rank = greatest(ceil(probability * col("total_documents")), lit(1))
        return rank.between(last_rank - col("documents") + 1, last_rank)

    decimals = array(*(lit(Decimal(str(probability))) for probability in probabilities))
    return F.filter(decimals.cast("array<decimal(13,12)>"), is_in_bin).cast(
        "array<double>"
    )


def _limits_at_length(limits: Sequence[int]) -> Column:
    """Return each limit's statistics on the first length at or above it, or else on the longest."""
    if not all(limit >= 0 for limit in limits):
        raise ValueError("context limits cannot be negative")

    def is_in_bin(limit: Column) -> Column:
        within_upper_bound = (limit <= col("length")) | (col("longer_documents") == 0)
        return within_upper_bound & (limit > coalesce("shorter_length", lit(-1)))

    def compute_stats(limit: Column) -> Column:
        truncated_in_bin = when(limit < col("length"), col("documents")).otherwise(0)
        truncated_docs = col("longer_documents") + truncated_in_bin
        kept_tokens = col("truncated_tokens") - (col("length") - limit) * truncated_docs
        return struct(
            limit.alias("context_limit"),
            truncated_docs.alias("cut_documents"),
            kept_tokens.alias("kept_tokens"),
        )

    return transform(
        F.filter(lit(list(limits)).cast("array<bigint>"), is_in_bin), compute_stats
    )


def compute_length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` that covers at least each given ``share`` of the documents."""
    return suffix_sums.select(
        explode(_quantiles_at_length(probabilities)).alias("share"), "length"
    )


def compute_truncation_totals(
    suffix_sums: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return the corpus-wide ``cut_documents`` and ``kept_tokens`` for each ``context_limit``."""
    return suffix_sums.select(inline(_limits_at_length(limits)), "total_tokens")


def build_length_report(
    suffix_sums: DataFrame, probabilities: Sequence[float], limits: Sequence[int]
) -> DataFrame:
    """Return the full histogram with the ``quantiles`` and ``limits`` that map to each row."""
    return suffix_sums.withColumns(
        {
            "quantiles": _quantiles_at_length(probabilities),
            "limits": _limits_at_length(limits),
        }
    )
