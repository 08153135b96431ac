"""Find duplicate passages whose seeds first occur outside the document with the full passage.

A seed is identified by its first occurrence, so every document containing it matches that position.
Two documents that share a passage therefore match the same two positions, one minimum passage
length apart. That pair is their grouping key; a frequent line alone does not produce one.

A window is "open" if it has words that are not yet marked for removal, and "closed" otherwise. Each
open window is aligned with earlier documents' windows for the same key, one at a time, until all
its open words are marked or no candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from hazardlake.llm.alignment import EDIT_COST, MAX_DROP, ExtensionCache
from hazardlake.llm.arrays import (
    find_duplicate_candidates,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    row_hashes,
    run_bounds,
    sliding_polynomials,
    argsort_rows,
)
from hazardlake.llm.chaining import (
    MAX_GAP_WORDS,
    Match,
    align_chain,
    build_chains,
    gap_cost_for,
)
from hazardlake.llm.frames import Batches, Output, list_column
from hazardlake.llm.seeds import SeedShape

# Field order of each exact match or removed passage in a flattened span list.
SPAN_FIELDS = ("doc_id", "source_id", "start", "end", "source_start")
# A window covers words ``start`` to ``end``. The other offsets are relative to ``start``: ``gap_*``
# spans the words between its two matches, and ``open_*`` the first to last word not yet removed.
WINDOW_SCHEMA = """key bigint, doc_id bigint, start bigint, end bigint, gap_start bigint, gap_end bigint,
    open_start bigint, open_end bigint"""
# The windows of one key bucket, flattened into an array. Closed windows have nothing left to
# remove, so they omit the fields after ``end``.
BUNDLE_SCHEMA = "bucket bigint, closed boolean, windows array<bigint>"

# No extension or bridge can cross a gap this long unless two consecutive words are unchanged.
_UNBRIDGEABLE_GAP_WORDS = max(
    2 * ((MAX_DROP + EDIT_COST + 1) // (EDIT_COST - 1) + 1), MAX_GAP_WORDS + 3
)
_OPEN_FIELDS, _CLOSED_FIELDS = 8, 4
_PAIR_BATCH_SIZE = 1 << 17
_WINDOW_BATCH_SIZE = 256
# One of the first few candidates often covers all open words, so filter a small batch first.
_INITIAL_WINDOW_BATCH_SIZE = 16
# Up to this many windows, comparing them one at a time is faster than vectorizing.
_SMALL_WINDOW_COUNT = 4


def _trim_spans(
    removed: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim span edges that overlap the ``removed`` spans (a row of starts and a row of ends)."""
    low, high = np.hstack([[[-2], [-1]], removed[:, np.argsort(removed[0])]])
    high = np.maximum.accumulate(high)
    group_starts = np.flatnonzero(np.append(True, low[1:] > high[:-1]))
    low = low[group_starts]
    high = high[np.append(group_starts[1:], len(high)) - 1]
    first, last = np.searchsorted(low, [starts, ends - 1], "right") - 1
    return np.maximum(starts, high[first]), np.where(
        high[last] >= ends, low[last], ends
    )


def _expand_spans_to_blocks(
    first: np.ndarray, last: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and block start for each block overlapping ``[first, last]``."""
    counts = last // size - first // size + 1
    return (
        offsets_to_segment_ids(lengths_to_offsets(counts)),
        concat_ranges(first // size, counts) * size,
    )


def _tile_matches(matches: np.ndarray, seed_size: int, min_words: int) -> np.ndarray:
    """Split matches at fixed source offsets into (document, source, start, end, offset) tiles.

    The document where a seed first occurs has no match with itself, so the blocks around its
    matches also become tiles. Further from a match, every seed is a first occurrence and the
    anchors already point to that document.
    """
    doc, source, start, end, source_start = matches
    block_size = min_words - seed_size
    shift = source_start - start
    margin = 2 * min_words
    match_idx, block_start = _expand_spans_to_blocks(
        source_start, end + shift - seed_size, block_size
    )
    tile_start = np.maximum(start[match_idx], block_start - shift[match_idx])
    tile_end = np.minimum(
        end[match_idx], block_start + min_words - 1 - shift[match_idx]
    )
    match_tiles = np.stack(
        [doc[match_idx], source[match_idx], tile_start, tile_end, block_start]
    )
    match_idx, block_start = _expand_spans_to_blocks(
        np.maximum(start - margin, 0), end - seed_size + margin, block_size
    )
    is_outside = (block_start < start[match_idx]) | (
        block_start + min_words - 1 > end[match_idx]
    )
    self_blocks = np.stack([doc[match_idx], block_start])[:, is_outside]
    self_blocks = self_blocks.take(argsort_rows(*self_blocks[::-1]), axis=1)
    doc, block_start = self_blocks[:, run_bounds(*self_blocks)[:-1]]
    return np.hstack(
        [match_tiles, [doc, doc, block_start, block_start + min_words - 1, block_start]]
    )


def _merge_windows(window_matrix: np.ndarray, bin_size: int) -> np.ndarray:
    """Merge windows that start in the same bin of ``bin_size`` words and differ only in extent."""
    candidate_idx = find_duplicate_candidates(window_matrix[0] + window_matrix[1])
    unique = np.delete(window_matrix, candidate_idx, axis=1)
    window_matrix = window_matrix.take(candidate_idx, axis=1)
    group_keys = np.vstack(
        [
            window_matrix[:2],
            window_matrix[2] // bin_size,
            window_matrix[2] * (window_matrix[-1] > 0),
            window_matrix[4:],
        ]
    )
    order = argsort_rows(*group_keys)
    window_matrix = window_matrix.take(order, axis=1)
    group_starts = run_bounds(*group_keys.take(order, axis=1))[:-1]
    merged = window_matrix.take(group_starts, axis=1)
    merged[2:4] = np.minimum.reduceat(
        window_matrix[2], group_starts
    ), np.maximum.reduceat(window_matrix[3], group_starts)
    return np.hstack([unique, merged])


def _spans(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``spans`` into a matrix with one row per ``SPAN_FIELDS`` entry, plus a ``cut`` mask."""
    span_lists = table["spans"].combine_chunks()
    counts = span_lists.value_lengths().to_numpy() // len(SPAN_FIELDS)
    span_matrix = span_lists.flatten().to_numpy().reshape(-1, len(SPAN_FIELDS)).T
    return span_matrix, table["cut"].to_numpy().repeat(counts)


def windows(spans: pa.Table, shape: SeedShape, min_words: int) -> Output:
    """Yield ``WINDOW_SCHEMA`` batches from all of each document's exact matches and removed passages."""
    span_matrix, is_removed = _spans(spans)
    # Map all documents onto one coordinate axis, spaced far apart.
    doc_ids = np.sort(pd.unique(span_matrix[0]))
    margin = 2 * min_words
    removed = span_matrix[2:4, is_removed] + (
        np.searchsorted(doc_ids, span_matrix[0, is_removed]) << 32
    )
    tiles = _tile_matches(span_matrix[:, ~is_removed], shape.size, min_words)
    doc, source, start, end, block_start = tiles.take(
        argsort_rows(tiles[0], tiles[2]), axis=1
    )
    doc_offset = np.searchsorted(doc_ids, doc) << 32
    is_repeated = source != doc
    start, end = doc_offset + start, doc_offset + end

    # Start a new region after more than ``min_words`` words without a repeated seed.
    max_end = np.maximum.accumulate(end * is_repeated)
    region = np.cumsum(is_repeated & (start - np.append(0, max_end[:-1]) > min_words))
    tile_hashes = row_hashes(source, block_start)
    padded_starts = np.maximum(start - margin, doc_offset)
    tile_idx = np.arange(len(start))
    pair_counts = np.searchsorted(start, end + margin) - tile_idx
    for batch_start, batch_end in pairwise(
        run_bounds(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)
    ):
        batch_idx = tile_idx[batch_start:batch_end]
        counts = pair_counts[batch_start:batch_end]
        left = np.repeat(batch_idx, counts)
        right = concat_ranges(batch_idx, counts)
        is_long_enough = end[right] - start[left] >= min_words - 2 * (shape.window - 1)
        left = left[is_long_enough]
        right = right[is_long_enough]
        key = row_hashes(tile_hashes[left], tile_hashes[right]).view(np.int64)
        window_start = padded_starts[left]
        inner_offsets = np.zeros((4, len(key)), np.int64)
        same_region_idx = np.flatnonzero(
            is_repeated[left] & is_repeated[right] & (region[left] == region[right])
        )
        left_tile = left[same_region_idx]
        right_tile = right[same_region_idx]
        open_start, open_end = _trim_spans(removed, start[left_tile], end[right_tile])
        offsets = (
            np.stack([end[left_tile], start[right_tile], open_start, open_end])
            - window_start[same_region_idx]
        )
        inner_offsets[:, same_region_idx] = offsets * (open_start < open_end)
        extent = window_start - doc_offset[left], end[right] + margin - doc_offset[left]
        yield _merge_windows(
            np.stack([key, doc[left], *extent, *inner_offsets]), 2 * margin
        )


def bundle_windows(window_matrix: np.ndarray, num_buckets: int) -> Output:
    """Pack windows into ``BUNDLE_SCHEMA`` rows, which Spark moves much faster than narrow rows."""
    is_open = window_matrix[-2] < window_matrix[-1]
    rows_by_state = {
        False: window_matrix.T[is_open],
        True: window_matrix[:_CLOSED_FIELDS].T[~is_open],
    }
    for is_closed, rows in rows_by_state.items():
        bucket = rows[:, 0] % num_buckets
        order = argsort_rows(bucket)
        bounds = run_bounds(bucket[order])
        window_lists = list_column(
            bounds * rows.shape[1], rows.take(order, axis=0).ravel()
        )
        yield bucket[order[bounds[:-1]]], np.full(
            len(window_lists), is_closed
        ), window_lists


def filter_by_open_keys(bundles: Batches) -> Output:
    """Yield a bucket's windows that are open or share a key with an open one, as ``WINDOW_SCHEMA``.

    Open ``bundles`` must come first. Only their keys stay in memory while the rest are streamed.
    """
    open_keys, key_index = set(), None
    for batch in bundles:
        num_closed = batch["closed"].true_count
        window_lists = batch["windows"]
        num_open = batch.num_rows - num_closed
        if num_open:
            rows = (
                window_lists[:num_open].flatten().to_numpy().reshape(-1, _OPEN_FIELDS)
            )
            open_keys.update(rows[:, 0].tolist())
            yield rows.T
        if num_closed and open_keys:
            key_index = pd.Index(list(open_keys)) if key_index is None else key_index
            rows = (
                window_lists[num_open:].flatten().to_numpy().reshape(-1, _CLOSED_FIELDS)
            )
            rows = rows[key_index.get_indexer(rows[:, 0]) >= 0]
            yield np.pad(rows.T, [(0, _OPEN_FIELDS - _CLOSED_FIELDS), (0, 0)])


def _find_maximal_exact_matches(
    seeds: np.ndarray, source_seeds: np.ndarray, size: int
) -> list[tuple]:
    """Return all maximal exact matches of two windows, given their ``size``-word n-gram ids."""
    width = len(source_seeds) + 2
    match_matrix = np.zeros((len(seeds) + 2, width), bool)
    np.equal(seeds[:, None], source_seeds, out=match_matrix[1:-1, 1:-1])
    # Match starts and ends alternate along each diagonal.
    cells = match_matrix.ravel()
    pos, source_pos = np.divmod(
        np.flatnonzero(cells[width + 1 :] != cells[: -width - 1]), width
    )
    edges = np.sort(((source_pos - pos) << 32) + pos)
    shift, pos = edges[::2] >> 32, edges & 0xFFFFFFFF
    start, end = pos[::2], pos[1::2] + (size - 1)
    matches = np.array([start, end, start + shift, end + shift, 0 * shift])
    return list(zip(*matches.take(np.lexsort((end, start)), axis=1).tolist()))


class _NgramIndex:
    """Index of the ``size``-word n-grams in a set of windows; equal n-grams share an id."""

    def __init__(self, word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> None:
        self._lengths = np.maximum(offsets[1:] - offsets[:-1] - size + 1, 0)
        self.offsets = lengths_to_offsets(self._lengths)
        ngram_hashes = sliding_polynomials(word_hashes, size)
        spans = zip(offsets.tolist(), self._lengths.tolist())
        ngram_ids, distinct = pd.factorize(
            np.concatenate([ngram_hashes[pos : pos + n] for pos, n in spans])
        )
        self.numbers = ngram_ids.astype(np.int32)
        self._windows = [
            self.numbers[start:end] for start, end in pairwise(self.offsets.tolist())
        ]
        self._places = np.zeros(len(distinct), np.int32)

    def of(self, window: int) -> np.ndarray:
        """Return the n-gram ids of a window."""
        return self._windows[window]

    def also_in(self, window: int, other: int) -> np.ndarray:
        """Return a mask of the n-grams in ``window`` that occur anywhere in ``other``."""
        self._places.put(self.of(other), 1)
        is_shared = self._places.take(self.of(window)) > 0
        self._places.put(self.of(other), 0)
        return is_shared

    def held_by(self, others: np.ndarray, window: int) -> np.ndarray:
        """Return one mask row for each of ``others``, marking the n-grams of ``window`` it contains."""
        if len(others) <= _SMALL_WINDOW_COUNT:
            return np.array([self.also_in(window, other) for other in others.tolist()])
        ngram_ids = self.of(window)
        self._places.put(ngram_ids, np.arange(1, len(ngram_ids) + 1, dtype=np.int32))
        positions = self._places.take(
            np.concatenate([self._windows[i] for i in others.tolist()])
        )
        is_shared = np.zeros((len(others), len(ngram_ids) + 1), bool)
        row_offsets = np.arange(0, is_shared.size, is_shared.shape[1]).repeat(
            self._lengths[others]
        )
        is_shared.ravel()[row_offsets + positions] = True
        is_shared = is_shared.take(self._places.take(ngram_ids), axis=1)
        self._places.put(ngram_ids, 0)
        return is_shared


class _WindowIndex:
    """The windows of one key in document order, with an inverted index of their bigrams.

    Most keys are shared by chance and ruled out by that index, so everything else is built lazily.
    """

    def __init__(self, hashes: list[bytes], size: int, min_words: int) -> None:
        self.words = [memoryview(buffer).cast("I") for buffer in hashes]
        self._size, self._min_words = size, min_words
        first_seen: dict[bytes, int] = {}
        self.twins = np.array(
            [first_seen.setdefault(buffer, i) for i, buffer in enumerate(hashes)]
        )
        self._line = np.frombuffer(b"".join(hashes), np.uint32)
        self._offsets = lengths_to_offsets([len(words) for words in self.words])

    @cached_property
    def _singles(self) -> _NgramIndex:
        return _NgramIndex(self._line, self._offsets, 1)

    @cached_property
    def _pairs(self) -> _NgramIndex:
        return _NgramIndex(self._line, self._offsets, 2)

    @cached_property
    def _seeds(self) -> _NgramIndex:
        return _NgramIndex(self._line, self._offsets, self._size)

    @cached_property
    def _by_pair(self) -> tuple[np.ndarray, np.ndarray]:
        """Inverted index from bigram to windows, as concatenated posting lists and their offsets."""
        bigram_ids = self._pairs.numbers.astype(np.int64)
        postings = (
            np.sort((bigram_ids << 32) + offsets_to_segment_ids(self._pairs.offsets))
            & 0xFFFFFFFF
        )
        return postings, lengths_to_offsets(np.bincount(bigram_ids))

    def _may_cut(
        self, window: int, candidates: np.ndarray, is_open: bytearray
    ) -> np.ndarray:
        """Prune ``candidates`` for which no passage over an open word can offset its edit cost.

        A passage starts and ends with a shared seed. Each of its words missing from the candidate
        costs one edit, and each additional missing bigram costs at least half an edit.
        """
        first_open = is_open.index(1)
        last_open = is_open.rindex(1)
        seed_mask = self._seeds.held_by(candidates, window)
        if not seed_mask.size:
            return candidates[:0]
        start = seed_mask.argmax(axis=1)
        end = len(is_open) - seed_mask[:, ::-1].argmax(axis=1)
        has_valid_span = seed_mask.any(axis=1) & (end - start >= self._min_words)
        has_valid_span &= (start <= last_open) & (end > first_open)
        candidates, seed_mask = candidates[has_valid_span], seed_mask[has_valid_span]
        if not len(candidates):
            return candidates
        word_mask, bigram_mask = (
            index.held_by(candidates, window) for index in (self._singles, self._pairs)
        )
        can_start, can_end = np.zeros((2, *word_mask.shape), bool)
        can_start[:, : seed_mask.shape[1]] = can_end[:, self._size - 1 :] = seed_mask
        half_edits = ~word_mask * np.int8(2)
        # A bridge may lead directly into a seed without an edit.
        half_edits[:, 1:] += (
            word_mask[:, :-1] & word_mask[:, 1:] & ~(bigram_mask | can_start[:, 1:])
        )
        score = (
            (2 - (EDIT_COST + 1) * half_edits)
            .astype(np.int32)
            .cumsum(axis=1, dtype=np.int32)
        )
        can_start[:, last_open + 1 :] = can_end[:, :first_open] = False
        min_start_score = np.minimum.accumulate(
            np.where(can_start, score - 2, 1 << 30), axis=1
        )
        lag = self._min_words - 1
        return candidates[
            (can_end[:, lag:] & (score[:, lag:] >= min_start_score[:, :-lag])).any(
                axis=1
            )
        ]

    def candidates(
        self,
        window: int,
        num_earlier: int,
        gap_start: int,
        gap_end: int,
        is_open: bytearray,
    ) -> Iterator[int]:
        """Yield distinct windows among the first ``num_earlier`` that may align across the gap."""
        if self.twins[window] < num_earlier:
            yield self.twins[window]
        candidate_idx = np.arange(num_earlier)
        if gap_end - gap_start >= _UNBRIDGEABLE_GAP_WORDS:
            (postings, bounds), gap_bigrams = (
                self._by_pair,
                self._pairs.of(window)[gap_start : gap_end - 1],
            )
            posting_starts = bounds.take(gap_bigrams)
            posting_ends = bounds[1:].take(gap_bigrams)
            cumulative_counts = lengths_to_offsets(posting_ends - posting_starts)
            width = _UNBRIDGEABLE_GAP_WORDS - 1
            rarest_idx = (
                cumulative_counts[width:] - cumulative_counts[:-width]
            ).argmin() + np.arange(width)
            spans = set(
                zip(
                    posting_starts[rarest_idx].tolist(),
                    posting_ends[rarest_idx].tolist(),
                )
            )
            has_bigram = np.zeros(len(self.words), bool)
            has_bigram[
                np.concatenate([postings[start:end] for start, end in spans])
            ] = True
            candidate_idx = candidate_idx[has_bigram[:num_earlier]]
        candidate_idx = candidate_idx[self.twins[candidate_idx] == candidate_idx]
        seen = set()
        if not len(candidate_idx):
            return
        batch_bounds = [
            0,
            *range(_INITIAL_WINDOW_BATCH_SIZE, len(candidate_idx), _WINDOW_BATCH_SIZE),
            len(candidate_idx),
        ]
        for batch_start, batch_end in pairwise(batch_bounds):
            for candidate in self._may_cut(
                window, candidate_idx[batch_start:batch_end], is_open
            ):
                shared_pos = self._seeds.also_in(candidate, window).nonzero()[0]
                # Candidates align identically if they differ only in words missing from this window.
                masked_words = np.asarray(
                    self.words[candidate]
                ) * self._singles.also_in(candidate, window)
                if (
                    signature := masked_words[
                        shared_pos[0] : shared_pos[-1] + self._size
                    ].tobytes()
                ) not in seen:
                    seen.add(signature)
                    yield candidate

    def matches(self, window: int, other: int) -> list[tuple]:
        """Return the exact matches between two windows as tuples of ``Match`` fields."""
        return _find_maximal_exact_matches(
            self._seeds.of(window), self._seeds.of(other), self._size
        )


def find_passages_for_key(
    key_windows: pa.Table, shape: SeedShape, min_words: int
) -> Iterator[tuple]:
    """Yield passages covering open words in one key's windows, which must be sorted by document."""
    doc_ids = key_windows["doc_id"].to_numpy()
    starts = key_windows["start"].to_numpy()
    offset_columns = ("gap_start", "gap_end", "open_start", "open_end")
    offsets = np.column_stack([key_windows[name].to_numpy() for name in offset_columns])
    index = _WindowIndex(key_windows["hashes"].to_pylist(), shape.size, min_words)
    words = index.words
    extension_cache = ExtensionCache()
    gap_cost = gap_cost_for(shape.size, min_words)

    # Cached because periodic text produces the same window many times.
    @cache
    def align_window(
        window: int, num_earlier: int, gap: tuple, open_span: tuple
    ) -> list[tuple[int, Match]]:
        is_open = bytearray(len(words[window]))
        passages = []
        np.asarray(is_open)[slice(*open_span)] = 1
        for candidate in index.candidates(window, num_earlier, *gap, is_open):
            for chain in build_chains(index.matches(window, candidate), gap_cost):
                start, end = chain[0][0], chain[-1][1]
                if end - start < 0.4 * min_words or is_open.find(1, start, end) < 0:
                    continue
                for passage in align_chain(
                    words[window], words[candidate], chain, extension_cache
                ):
                    start, end = passage[:2]
                    if end - start >= min_words and 1 in is_open[start:end]:
                        is_open[start:end] = bytes(end - start)
                        passages.append((candidate, passage))
                if 1 not in is_open:
                    return passages
        return passages

    earlier_counts = np.searchsorted(doc_ids, doc_ids)
    for window in np.flatnonzero(
        (offsets[:, 2] < offsets[:, 3]) & (earlier_counts > 0)
    ):
        gap, open_span = map(tuple, offsets[window].reshape(2, 2).tolist())
        for candidate, passage in align_window(
            index.twins[window], earlier_counts[window], gap, open_span
        ):
            base_offsets = (
                starts[window],
                starts[window],
                starts[candidate],
                starts[candidate],
                0,
            )
            yield doc_ids[window], doc_ids[candidate], *map(
                sum, zip(passage, base_offsets)
            )
