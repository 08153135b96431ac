"""Sequence alignment of words or shingles, run locally within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Penalty per edit in an extension. A match scores 1, so the break-even point is 80% identity.
EDIT_COST = 4
# X-drop threshold: an extension stops once it falls this far below its best score.
MAX_DROP = 32

_INITIAL_BAND_WIDTH = 16
# Number of items of each sequence that an extension inspects when it finds no match.
_NO_MATCH_LOOKAHEAD = MAX_DROP // EDIT_COST + 2
# After its first edit, an extension stops within this many items unless a bigram matches.
_NO_BIGRAM_LOOKAHEAD = 2 * (MAX_DROP // (EDIT_COST - 1) + 2)
_EXTENSION_CACHE_SIZE = 1 << 13


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:size] != second[:size])
    return int(mismatches[0]) if len(mismatches) else size


def _filter_shared_values(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    if not len(others):
        return values[:0]
    others = np.sort(others)
    return values[others.take(np.searchsorted(others, values), mode="clip") == values]


def _count_matches_in_band(
    first: np.ndarray, second: np.ndarray, max_skips: int
) -> int:
    """Return the best match count when skipping up to ``max_skips`` items of the shorter ``first``."""
    upper_offset = max_skips + len(second) - len(first) + 1
    row = np.zeros(len(second) + 1, np.int32)
    for i, item in enumerate(first):
        low = max(i - max_skips, 0)
        high = min(i + upper_offset, len(second))
        best = np.maximum(
            row[low + 1 : high + 1], row[low:high] + (second[low:high] == item)
        )
        np.maximum.accumulate(best, out=row[low + 1 : high + 1])
    return int(row[-1])


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Check for a common subsequence of at least ``min_length`` items using banded alignment.

    Items found in only one sequence never match, and a common prefix or suffix always does, so both
    are stripped first. The band starts narrow and widens to the maximum that ``min_length`` allows,
    so the result is exact.
    """
    first, second = sorted(
        (_filter_shared_values(first, second), _filter_shared_values(second, first)),
        key=len,
    )
    for _ in ("front", "back"):
        prefix_len = _common_prefix_length(first, second)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
        min_length = min_length - prefix_len
    max_skips = len(first) - min_length
    band_width = _INITIAL_BAND_WIDTH
    if min_length <= 0 or max_skips < 0:
        return min_length <= 0
    while (
        _count_matches_in_band(first, second, min(band_width, max_skips)) < min_length
    ):
        if band_width >= max_skips:
            return False
        band_width *= 8
    return True


def _compute_extension(
    first: Sequence[int], second: Sequence[int]
) -> tuple[tuple[int, int, int], int]:
    """Return the result of ``extend`` and the length of the input prefixes it depends on."""
    if set(first[:_NO_MATCH_LOOKAHEAD]).isdisjoint(second[:_NO_MATCH_LOOKAHEAD]):
        return (0, 0, 0), _NO_MATCH_LOOKAHEAD
    first_len = len(first)
    second_len = len(second)
    prefix_len = 0
    for a, b in zip(first, second):
        if a != b:
            break
        prefix_len += 1
    best = (prefix_len, prefix_len, 0)
    best_score = 2 * prefix_len
    limit = prefix_len + _NO_BIGRAM_LOOKAHEAD
    if set(pairwise(first[prefix_len:limit])).isdisjoint(
        pairwise(second[prefix_len:limit])
    ):
        return best, limit
    # Scores are doubled. The frontier has one position per diagonal from min_diagonal up; -1 is none.
    frontier = [prefix_len]
    min_diagonal = 0
    edits = 0
    max_pos = prefix_len
    min_score = best_score - 2 * MAX_DROP
    while frontier:
        next_frontier = []
        lower_pos = -1
        current_pos = -1
        cost = 2 * (EDIT_COST + 1) * edits
        for diagonal, pos in enumerate(frontier, min_diagonal):
            end = (
                first_len
                if first_len + diagonal < second_len
                else second_len - diagonal
            )
            if 0 <= pos <= end:
                while pos < end and first[pos] == second[pos + diagonal]:
                    pos += 1
                if pos > max_pos:
                    max_pos = pos
                score = pos + pos + diagonal - cost
                if score >= min_score:
                    if score > best_score:
                        best = (pos, pos + diagonal, edits)
                        best_score = score
                        min_score = score - 2 * MAX_DROP
                    next_frontier.append(lower_pos if lower_pos > pos else pos + 1)
                    lower_pos = current_pos if current_pos > pos else pos + 1
                    current_pos = pos
                    continue
            next_frontier.append(lower_pos)
            lower_pos, current_pos = current_pos, -1
        frontier = [*next_frontier, lower_pos, current_pos]
        min_diagonal = min_diagonal - 1
        edits = edits + 1
        while frontier and frontier[-1] < 0:
            frontier.pop()
        while frontier and frontier[0] < 0:
            del frontier[0]
            min_diagonal += 1
    return best, max_pos + edits


def extend(first: Sequence[int], second: Sequence[int]) -> tuple[int, int, int]:
    """Return the lengths of the best-scoring aligned prefixes and the edit count between them.

    For each edit count, only the furthest point on each diagonal is kept (Zhang et al., "A greedy
    algorithm for aligning DNA sequences", 2000), and only while within ``MAX_DROP`` of the best score.
    """
    return _compute_extension(first, second)[0]


class ExtensionCache:
    """Memoized ``extend`` for repetitive texts, where the same extensions recur many times."""

    def __init__(self) -> None:
        self._depths: dict[tuple[bytes, bytes], set[int]] = {}
        self._known: dict[tuple[int, bytes, bytes], tuple[int, int, int]] = {}

    def __call__(self, first: memoryview, second: memoryview) -> tuple[int, int, int]:
        if not (first and second):
            return 0, 0, 0
        if len(self._known) >= _EXTENSION_CACHE_SIZE:
            self._depths, self._known = {}, {}
        prefixes = (
            first[:_NO_MATCH_LOOKAHEAD].tobytes(),
            second[:_NO_MATCH_LOOKAHEAD].tobytes(),
        )
        if cached := self._known.get((_NO_MATCH_LOOKAHEAD * first.itemsize, *prefixes)):
            return cached
        first_bytes = first.tobytes()
        second_bytes = second.tobytes()
        depths = self._depths.setdefault(prefixes, set())
        for depth in depths:
            if cached := self._known.get(
                (depth, first_bytes[:depth], second_bytes[:depth])
            ):
                return cached
        best, num_items = _compute_extension(first.tolist(), second.tolist())
        depths.add(depth := num_items * first.itemsize)
        self._known[depth, first_bytes[:depth], second_bytes[:depth]] = best
        return best
