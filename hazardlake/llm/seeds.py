"""Link each repeated word k-mer to its first occurrence in the corpus.

Seeds are minimizers: the k-mer with the smallest hash among ``window`` consecutive k-mers. Two texts
that share ``size + window - 1`` consecutive words therefore share a seed. A seed in ``n`` documents
yields ``n - 1`` anchors rather than all pairs. To avoid collecting all occurrences in one task,
each is first linked to the earliest one in its chunk, and only those are shuffled by seed.

Seeds take more space than their text, so the corpus is searched one seed partition at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazardlake.llm.arrays import (
    find_duplicate_candidates,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_bounds,
    sliding_hashes,
    argsort_rows,
)
from hazardlake.llm.blocks import BLOCK_SCHEMA, ShardRouter, assign_shards
from hazardlake.llm.frames import (
    Batches,
    Output,
    map_partitions,
    settled,
    iter_text_chunks,
)
from hazardlake.llm.words import hash_lowercase_words

# Up to this many shards, there are too few seeds to justify scanning the texts twice.
MAX_SHARDS_PER_PASS = 16

# Sized so that a batch's word arrays fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 19
_ANCHOR_SCHEMA = "doc_id bigint, position bigint, size bigint, source_id bigint, source_position bigint"
# Row indices of a seed matrix.
_HASH, _DOC, _POSITION, _SIZE = range(4)


class SeedShape(NamedTuple):
    """Minimizer parameters: seeds of ``size`` words, with at least one per ``window`` positions."""

    size: int
    window: int


class SeedPartition(NamedTuple):
    """One of ``total`` hash partitions of the seeds."""

    number: int
    total: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned ``hashes`` that belong to this partition."""
        high_bits = (hashes >> 32).astype(np.uint32)
        # NumPy division by a scalar is many times faster than modulo.
        return high_bits - high_bits // self.total * self.total == self.number


ALL_SEEDS = SeedPartition(0, 1)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizers(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of a sliding ``window`` in their text."""
    ranks = (hashes >> 33).astype(np.uint32) + 1
    window_mins = _sliding_extreme(np.minimum, np.pad(ranks, window - 1), window)
    # Windows are indexed by their last position. Mask those that cross the start of a text.
    window_mins[concat_ranges(offsets[:-1], np.full(len(offsets) - 1, window - 1))] = 0
    return np.flatnonzero(ranks == _sliding_extreme(np.maximum, window_mins, window))


def _extract_seeds(
    words: np.ndarray, bounds: np.ndarray, shape: SeedShape, partition: SeedPartition
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the seeds in ``partition`` and their start indices in ``words``."""
    hashes = sliding_hashes(words, shape.size)
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - shape.size + 1, 0)
    in_bounds = np.tile([True, False], len(counts)).repeat(
        np.ravel([counts, lengths - counts], "F")
    )
    in_bounds = in_bounds[: len(hashes)]
    if shape.window == 1:
        indices = np.flatnonzero(in_bounds & partition.has(hashes))
    else:
        offsets = lengths_to_offsets(counts)
        indices = find_minimizers(hashes[in_bounds], offsets, shape.window)
        indices += (bounds - offsets)[:-1].repeat(
            np.diff(np.searchsorted(indices, offsets))
        )
        indices = indices[partition.has(hashes.take(indices))]
    return hashes.take(indices).view(np.int64), indices


def _seeds(
    chunk: pa.RecordBatch,
    shapes: Sequence[SeedShape],
    partition: SeedPartition = ALL_SEEDS,
) -> np.ndarray:
    max_size = max(shape.size for shape in shapes)
    results = []
    for batch in iter_text_chunks([chunk], _BYTES_PER_BATCH):
        (words, bounds), doc_ids = (
            hash_lowercase_words(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        for shape in shapes:
            hashes, indices = _extract_seeds(words, bounds, shape, partition)
            offsets = np.searchsorted(indices, bounds)
            doc_start = bounds[:-1].repeat(np.diff(offsets))
            position = indices - doc_start
            # Repetitive text repeats a few seeds. One of each per max_size words is enough to cover it.
            keep = np.ones(len(hashes), bool)
            candidates = find_duplicate_candidates(hashes + doc_start)
            dedup_keys = (
                hashes[candidates]
                + doc_start[candidates]
                + position[candidates] // max_size
            )
            keep[candidates] = False
            keep[candidates[np.unique(dedup_keys, return_index=True)[1]]] = True
            doc = doc_ids.repeat(np.diff(offsets))[keep]
            results.append(
                [
                    hashes[keep],
                    doc,
                    position[keep],
                    np.broadcast_to(shape.size, len(doc)),
                ]
            )
    return np.concatenate(
        [array for column in zip(*results) for array in column]
    ).reshape(4, -1)


def _link_to_first_occurrence(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's first seed, in hash order, and anchors for all other seeds."""
    # A hash prefix is enough to order most seeds. Only ties need a sort on the full key.
    index_bits = seeds.shape[1].bit_length()
    sort_keys = seeds[_HASH].view(np.uint64) >> index_bits << index_bits
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    order = sort_keys.view(np.int64) & ((1 << index_bits) - 1)
    is_tied = np.zeros(len(sort_keys) + 1, bool)
    sort_keys >>= index_bits
    is_tied[1:-1] = sort_keys[1:] == sort_keys[:-1]
    tied_idx = np.flatnonzero(is_tied[1:] | is_tied[:-1])
    hashes, doc, position, _ = ties = seeds.take(order[tied_idx], axis=1)
    tie_order = argsort_rows(hashes ^ np.iinfo(np.int64).min, doc, position)
    order[tied_idx], ties = order[tied_idx[tie_order]], ties.take(tie_order, axis=1)
    bounds = run_bounds(ties[_HASH])
    first_idx = np.repeat(bounds[:-1], np.diff(bounds))
    repeat_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    anchors = ties[_DOC:].take(repeat_idx, axis=1), ties[_DOC:_SIZE].take(
        first_idx[repeat_idx], axis=1
    )
    return np.delete(order, tied_idx[repeat_idx]), np.vstack(anchors)


def _resolve_anchor_sources(anchors: np.ndarray) -> np.ndarray:
    """Redirect anchors that point at another anchor's seed to that anchor's source."""
    doc_codes, (size_codes, sizes) = pd.factorize(anchors[[0, 3]].ravel())[
        0
    ], pd.factorize(anchors[2])
    seed_keys, source_keys = mix64(
        ((doc_codes.reshape(2, -1) << 32) + anchors[[1, 4]]) * len(sizes) + size_codes
    )
    parent_idx = pd.Index(seed_keys).get_indexer(source_keys)
    anchors[3:, parent_idx >= 0] = anchors[3:, parent_idx[parent_idx >= 0]]
    return anchors


def merge_anchors(anchors: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent anchors on a diagonal; sort by document, source and diagonal."""
    doc, start, size, source, source_start = anchors
    order = argsort_rows(doc, source, source_start - start, start)
    doc, start, size, source, source_start = anchors = anchors.take(order, axis=1)
    diagonal = (
        offsets_to_segment_ids(run_bounds(doc, source, source_start - start)) << 32
    )
    max_end = np.maximum.accumulate(diagonal + start + size)
    run_starts = np.flatnonzero(diagonal + start > np.append(-1, max_end[:-1]))
    merged = anchors.take(run_starts, axis=1)
    merged[2] = (max_end - diagonal)[
        np.append(run_starts[1:], len(max_end)) - 1
    ] - start[run_starts]
    return merged


def find_anchors(
    texts: DataFrame,
    shapes: Sequence[SeedShape],
    num_shards: int,
    partition: SeedPartition = ALL_SEEDS,
    *,
    merge: bool = False,
) -> DataFrame:
    """Return an anchor (``doc_id``, ``position``, ``size``) for each repeated seed in ``partition``.

    ``source_id`` and ``source_position`` locate the first occurrence, which may be in the same
    document. Positions are word offsets. If ``merge`` is set, ``merge_anchors`` runs on each shard.
    """
    seed_router = ShardRouter(num_shards)
    doc_router = ShardRouter(math.ceil(num_shards / 2))

    def link_within_chunks(batches: Batches) -> Output:
        chunk_seeds = (
            _seeds(chunk, shapes, partition) for chunk in iter_text_chunks(batches)
        )
        while seed_group := list(islice(chunk_seeds, partition.total)):
            seeds = np.hstack(seed_group)
            first_idx, anchors = _link_to_first_occurrence(seeds)
            # Sort the indices by shard first, so the seeds need only one random-access gather.
            shard_ids = assign_shards(seeds[_HASH], num_shards).take(first_idx)
            order = np.argsort(shard_ids, kind="stable")
            first_idx = first_idx.take(order)
            yield seed_router.send(
                shard_ids.take(order), [column.take(first_idx) for column in seeds]
            )
            # Send anchors through the same shuffle with a negative shard id to avoid a second pass.
            anchor_shard = ~assign_shards(mix64(anchors[0, :1]), num_shards).astype(
                np.int64
            )
            yield seed_router.send(anchor_shard.repeat(anchors.shape[1]), anchors)

    def link_across_chunks(shard: int, received: np.ndarray) -> Output:
        anchors = received if shard < 0 else _link_to_first_occurrence(received)[1]
        # Co-locate a chunk's anchors with the cross-chunk anchor of their common source, if any.
        join_key = anchors[3 if shard < 0 else 0]
        order = argsort_rows(anchors[0], anchors[1])
        yield doc_router.send(
            assign_shards(mix64(join_key[order]), doc_router.shards), anchors[:, order]
        )

    def resolve_sources(_: int, anchors: np.ndarray) -> Output:
        yield (
            merge_anchors(_resolve_anchor_sources(anchors))
            if merge
            else _resolve_anchor_sources(anchors)
        )

    blocks = seed_router.receive(
        map_partitions(texts, link_within_chunks, BLOCK_SCHEMA),
        link_across_chunks,
        BLOCK_SCHEMA,
    )
    return doc_router.receive(blocks, resolve_sources, _ANCHOR_SCHEMA)


def find_anchors_by_partition(
    texts: DataFrame, shapes: Sequence[SeedShape], num_shards: int
) -> DataFrame:
    """Return all anchors, partially merged, keeping about half of the seeds on disk at a time."""
    if num_shards <= MAX_SHARDS_PER_PASS:
        return find_anchors(texts, shapes, num_shards, merge=True)
    # Each of the router's shuffles keeps a copy of the seeds.
    num_passes = 2 * ShardRouter(math.ceil(num_shards / 2)).shuffles
    partition_anchors = (
        find_anchors(
            texts,
            shapes,
            math.ceil(num_shards / num_passes),
            SeedPartition(i, num_passes),
            merge=True,
        )
        for i in range(num_passes)
    )
    return reduce(DataFrame.union, map(settled, partition_anchors))
