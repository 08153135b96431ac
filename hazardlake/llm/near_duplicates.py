"""Cluster near-duplicate documents into classes using Order MinHash and banded alignment.

Two texts are linked if their word shingle sequences align well enough: ``m`` matches between
sequences of length ``a`` and ``b`` give a similarity of ``m / (a + b - m)``. This equals their
Jaccard similarity unless passages were reordered. A class is a connected component of these links.

1. Collapse exact duplicates.
2. Bucket texts by sketch band and align each with one pivot from its bucket. This resolves every
   bucket whose members are all near duplicates, regardless of its size.
3. Re-bucket the members of unresolved buckets by their rarest shingles. This separates texts that
   share only boilerplate, while texts that can be linked still share a bucket.
4. Process these buckets with a growing number of pivots (see ``buckets``) until none contains more
   than one class.

No bucket is capped or expanded into all its pairs, and no link between candidates is lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    row_number,
)

from hazardlake.llm import buckets
from hazardlake.llm.alignment import has_common_subsequence
from hazardlake.llm.buckets import SimilarityThreshold
from hazardlake.llm.frames import (
    map_texts,
    deduplicate_by_key,
    select_texts,
    filter_by_ids,
    exclude_by_ids,
)
from hazardlake.llm.order_minhash import OrderMinHash, rehash_repeated_shingles
from hazardlake.operators.components import connected_components
from hazardlake.operators.skew import broadcast_if_small, lookup_join, salted_join
from hazardlake.session import checkpoint, checkpoint_and_coalesce

# Factor by which the number of pivots grows on each pass.
PIVOT_GROWTH = 64
# Approximate number of alignments per task when a pivot's pairs are split across partitions.
PAIRS_PER_PARTITION = 1_000
LINKS_PER_TASK = 500_000


def _compute_sketches(texts: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        shingles = sketcher.shingles(batch["text"])
        digests = map(xxhash.xxh3_128_digest, shingles)
        sizes = map(len, shingles)
        return (
            batch["doc_id"],
            list(digests),
            list(sizes),
            list(sketcher.sketches(shingles)),
        )

    schema = "doc_id bigint, digest binary, size bigint, bands array<bigint>"
    return checkpoint(map_texts(texts, sketch_batch, schema))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to its ``original``, the smallest id with the same words."""
    originals = checkpoint_and_coalesce(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(
        sketches.select("doc_id", "digest"), originals, ["digest"], ["doc_id"]
    )
    return checkpoint_and_coalesce(
        duplicates.filter("doc_id != original").select("doc_id", "original")
    )


def _bucket_by_bands(sketches: DataFrame) -> DataFrame:
    """Return the members of band buckets with multiple texts, each starting in its own class."""
    members = sketches.select(explode("bands").alias("bucket"), "doc_id", "size")
    shared_buckets = checkpoint_and_coalesce(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = lookup_join(members, shared_buckets, ["bucket"], ["doc_id"], "semi")
    doc_id = col("doc_id")
    null_parities = lit(None).cast("array<bigint>")
    return checkpoint_and_coalesce(members).withColumns(
        {
            "class": doc_id,
            "shared": col("size"),
            "parities": null_parities,
            "previous": doc_id,
        }
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verification and re-bucketing steps that need the candidates' full texts."""

    sketcher: OrderMinHash
    threshold: SimilarityThreshold

    def _linked(self, batch: pa.RecordBatch) -> Sequence:
        is_linked = [
            has_common_subsequence(
                left, right, math.ceil(self.threshold.needed(len(left), len(right)))
            )
            for left, right in zip(
                *map(self.sketcher.shingles, (batch["text"], batch["other"]))
            )
        ]
        return batch.select(["doc_id", "pivot_id"]).filter(is_linked).columns

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the member-pivot pairs that meet the threshold, as ``source`` and ``target``."""
        pairs = buckets.pairs(members, self.threshold)
        member_texts = texts.join(broadcast_if_small(pairs), "doc_id")
        pivot_texts = filter_by_ids(
            texts, pairs.select(col("pivot_id").alias("doc_id"))
        )
        pivot_texts = pivot_texts.toDF("pivot_id", "other")
        text_pairs = salted_join(
            member_texts,
            pivot_texts,
            ["pivot_id"],
            ["doc_id"],
            rows_per_part=PAIRS_PER_PARTITION,
        )
        return checkpoint(
            map_texts(text_pairs, self._linked, "source bigint, target bigint")
        )

    def _labelled(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            rehash_repeated_shingles(shingles)
            for shingles in self.sketcher.shingles(batch["text"])
        ]

    def _occurrences(self, batch: pa.RecordBatch) -> Sequence:
        shingles = self._labelled(batch)
        row_idx = np.repeat(np.arange(len(shingles)), list(map(len, shingles)))
        doc_columns = batch.select(["doc_id", "class"]).take(row_idx).columns
        return *doc_columns, np.concatenate(shingles).view(np.int64)

    def _outlines(self, batch: pa.RecordBatch) -> Sequence:
        shingles = self._labelled(batch)
        return (
            batch["doc_id"],
            list(map(len, shingles)),
            list(map(buckets.parities, shingles)),
        )

    def by_rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Bucket texts, which must have a ``class`` column, by their rarest shingles.

        This is prefix and positional filtering (Xiao et al., "Efficient similarity joins for near
        duplicate detection", 2008). Two texts cannot match on any shingle rarer than the rarest one
        they share, so that shingle must be in the prefix of both.
        """
        occurrences = map_texts(
            texts, self._occurrences, "doc_id bigint, class bigint, bucket bigint"
        )
        summary_schema = "doc_id bigint, size bigint, parities array<bigint>"
        summaries = map_texts(texts, self._outlines, summary_schema)
        bucket_stats = occurrences.groupBy("bucket").agg(
            count("*").alias("holders"), buckets.has_multiple_classes()
        )
        mixed_buckets = checkpoint_and_coalesce(
            bucket_stats.filter("mixed").drop("mixed")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), "bucket"
        )
        next_rarer = coalesce(lead("bucket").over(frequency_window), "doc_id")
        return checkpoint_and_coalesce(
            salted_join(occurrences, mixed_buckets, ["bucket"], ["doc_id"])
            .withColumns(
                {"shared": row_number().over(frequency_window), "previous": next_rarer}
            )
            .join(summaries, "doc_id")
            .filter(col("shared") >= self.threshold.least_needed(col("size")))
            .drop("holders")
        )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its ``class``, labelled by an arbitrary member's id."""
    links = links.coalesce(links.count() // LINKS_PER_TASK + 1)
    return broadcast_if_small(
        checkpoint_and_coalesce(connected_components(links).toDF("doc_id", "class"))
    )


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    df = df.drop("class").join(classes, "doc_id", "left")
    return df.withColumn("class", coalesce("class", "doc_id"))


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, verifier: _CandidateVerifier
) -> DataFrame:
    """Return the ``class`` of every ``doc_id`` linked to another member of one of its buckets."""
    texts = checkpoint(filter_by_ids(texts, members))
    members = buckets.select_pivots(members, 1, verifier.threshold)
    links = verifier.links(members, texts)
    classes = _find_connected_components(links)

    unresolved = buckets.filter_mixed_buckets(
        _with_class(buckets.get_remaining_members(members), classes)
    )
    texts = checkpoint(filter_by_ids(texts, unresolved))
    if texts.isEmpty():
        return classes
    members = verifier.by_rare_shingles(_with_class(texts, classes))
    num_pivots = PIVOT_GROWTH
    while not members.isEmpty():
        members = buckets.select_pivots(members, num_pivots, verifier.threshold)
        if (
            not members.isEmpty()
            and (new_links := verifier.links(members, texts)).count()
        ):
            links = links.union(new_links)
            classes = _find_connected_components(links)
        members = _with_class(buckets.get_remaining_members(members), classes)
        num_pivots = num_pivots * PIVOT_GROWTH
    return classes


def find_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, sketcher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the smallest id among its exact and near duplicates.

    Texts are split on whitespace and compared in full, ignoring case. Texts shorter than a shingle
    match only exact duplicates, and null and empty texts are all duplicates of each other. Rows
    with a null id are dropped; for duplicate ids, the greatest text is kept. Other columns are
    ignored, and an empty input returns no rows.
    """
    verifier = _CandidateVerifier(sketcher, SimilarityThreshold(threshold))
    texts = deduplicate_by_key(select_texts(docs))
    sketches = _compute_sketches(texts, sketcher)
    exact_duplicates = broadcast_if_small(_find_exact_duplicates(sketches))
    members = _bucket_by_bands(sketches.join(exact_duplicates, "doc_id", "anti"))
    classes = _cluster_candidates(members, texts, verifier)
    min_ids = checkpoint_and_coalesce(
        classes.groupBy("class").agg(F.min("doc_id").alias("least"))
    )
    class_lookup = lookup_join(
        classes.toDF("original", "class"), min_ids, ["class"], ["original"]
    )
    originals = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", coalesce("original", "doc_id").alias("original")
    )
    assignments = lookup_join(originals, class_lookup, ["original"], ["doc_id"], "left")
    return assignments.select("doc_id", coalesce("least", "original").alias("class_id"))


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_key(docs), classes.filter("doc_id != class_id")
    )
