"""Select candidate pairs within buckets without an all-pairs comparison.

Each member has a ``bucket``, a ``doc_id``, a ``class`` (its connected component so far), a ``size``
in shingles, ``shared`` (an upper bound on the shingles it can match in another member) and, if
known, its shingle ``parities``. Members with the same ``previous`` bucket are compared there instead.

Each pass selects a few members of a bucket as pivots, compares them with the members of other
classes and removes them from the bucket. A bucket is finished once its remaining members all belong
to one class, so a cluster of near-duplicates needs only a few pivots regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    desc,
    get,
    least,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hazardlake.operators.keyed import first_per_key
from hazardlake.operators.skew import lookup_join
from hazardlake.session import checkpoint_and_coalesce

PARITY_BITS = 1024

_MEMBER_COLUMNS = (
    "bucket",
    "doc_id",
    "class",
    "size",
    "shared",
    "parities",
    "previous",
)
# This many pivots take a few tens of megabytes, including their parity bitmaps.
_MAX_BROADCAST_PIVOTS = 100_000
# Prevents rounding errors from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum ``similarity`` for linking two texts, converted to matched shingle counts."""

    similarity: float

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("the threshold lies above 0 and is at most 1")

    def needed(self, size: int | Column, other_size: int | Column) -> float | Column:
        """Return the number of matches required to link two texts of the given sizes."""
        return (
            self.similarity / (1 + self.similarity) * (size + other_size) - _TOLERANCE
        )

    def least_needed(self, size: Column) -> Column:
        """Return a lower bound on the matches required to link a text of this size to any other."""
        return self.similarity * size - _TOLERANCE


def parities(shingles: np.ndarray) -> np.ndarray:
    """Hash distinct shingles into bins and return a bitmap of the bins with an odd count.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles
    (Sandes et al., "Bitmap filter", 2020).
    """
    counts = np.bincount(
        (shingles % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS
    )
    return np.packbits(counts & 1).view(np.int64)


def has_multiple_classes() -> Column:
    """Return the aggregate column ``mixed``, which is true if a bucket has more than one class."""
    return (F.min("class") != F.max("class")).alias("mixed")


def filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep only the members of buckets that have more than one class."""
    mixed_buckets = checkpoint_and_coalesce(
        members.groupBy("bucket").agg(has_multiple_classes()).filter("mixed")
    )
    return lookup_join(members, mixed_buckets, ["bucket"], ["doc_id"], "semi")


def select_pivots(
    members: DataFrame, count: int, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the members that can still be linked, with about ``count`` per bucket marked ``is_pivot``.

    One pivot is the member with the fewest unshared shingles, which is the most likely to link. The
    others are sampled from outside the bucket's main class, since each exhausted class brings the
    bucket closer to completion. If the sample covers all such members, ``last_pass`` is set. Buckets
    with identical members are deduplicated.
    """
    doc_hash = xxhash64("doc_id", lit(count))
    random_fraction = shiftrightunsigned(doc_hash, 11) / 2**53
    bucket_stats = members.groupBy("bucket").agg(
        has_multiple_classes(),
        (F.min("previous") != F.max("previous")).alias("first_meeting"),
        F.count("*").alias("members"),
        bit_xor(doc_hash).alias("roster"),
        F.sum("shared").alias("room"),
        F.min("size").alias("least_size"),
        min_by("doc_id", col("size") - col("shared") + random_fraction).alias("lead"),
        # Use the class of a random member, which is most likely the largest class.
        max_by("class", random_fraction).alias("main_class"),
    )
    active_buckets = bucket_stats.filter("mixed AND first_meeting")
    distinct_buckets = first_per_key(
        active_buckets, ["roster"], [desc("room"), "bucket"]
    )
    last_pass = col("members") < count
    is_sampled = (col("class") != col("main_class")) & (
        random_fraction * col("members") < count - 1
    )
    is_pivot = (col("doc_id") == col("lead")) | is_sampled
    return checkpoint_and_coalesce(
        lookup_join(
            members, checkpoint_and_coalesce(distinct_buckets), ["bucket"], ["doc_id"]
        )
        .filter(col("shared") >= threshold.needed(col("size"), col("least_size")))
        .select(
            *_MEMBER_COLUMNS, is_pivot.alias("is_pivot"), last_pass.alias("last_pass")
        )
    )


def pairs(members: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Return the (``doc_id``, ``pivot_id``) pairs across classes that could meet the threshold."""
    pivots = members.filter("is_pivot").select(
        "bucket", struct(*_MEMBER_COLUMNS[1:]).alias("pivot")
    )
    size = col("size")
    pivot_size = col("pivot.size")
    hamming_distance = sum(
        bit_count(get("parities", word).bitwiseXOR(get("pivot.parities", word)))
        for word in range(PARITY_BITS // 64)
    )
    max_matches = least(
        "shared", "pivot.shared", (size + pivot_size - hamming_distance) / 2
    )
    return checkpoint_and_coalesce(
        lookup_join(
            members,
            pivots,
            ["bucket"],
            ["doc_id"],
            max_broadcast_rows=_MAX_BROADCAST_PIVOTS,
        )
        .filter("class != pivot.class AND previous != pivot.previous")
        .filter("NOT is_pivot OR doc_id > pivot.doc_id")
        .filter(max_matches >= threshold.needed(size, pivot_size))
        .select("doc_id", col("pivot.doc_id").alias("pivot_id"))
        .distinct()
    )


def get_remaining_members(members: DataFrame) -> DataFrame:
    """Return the members left for the next pass after the pivots have been compared."""
    return members.filter("NOT is_pivot AND NOT last_pass").select(*_MEMBER_COLUMNS)
