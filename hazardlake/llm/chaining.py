"""Collinear chaining of exact matches between two texts, and alignment of the resulting chains."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from hazardlake.llm.alignment import EDIT_COST, extend

# Penalty for each word that a chain skips in either text; a matched word scores 1.
GAP_COST = 0.1
# Aligned segments separated by a longer gap are treated as separate passages.
MAX_GAP_WORDS = 20


class Match(NamedTuple):
    """A match of words ``start`` to ``end`` of a text, found at ``source_start`` in its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries. Entries can only increase."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-math.inf, -1)] * (size + 1)
        self._size = size

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Replace the entry at ``index`` if ``entry`` is greater."""
        nodes = self._nodes
        size = self._size
        index = index + 1
        while index <= size and entry > nodes[index]:
            nodes[index] = entry
            index += index & -index

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum of the first ``count`` entries."""
        nodes = self._nodes
        max_entry = nodes[count]
        while count := count & (count - 1):
            if nodes[count] > max_entry:
                max_entry = nodes[count]
        return max_entry


def gap_cost_for(seed_size: int, gap: int) -> float:
    """Return a gap cost low enough that one seed outweighs skipping ``gap`` words in both texts."""
    return min(GAP_COST, seed_size / (2 * gap + 1))


def build_chains(
    matches: Iterable[Match], gap_cost: float = GAP_COST
) -> Iterator[list[Match]]:
    """Partition matches into collinear chains, yielding the highest-scoring chain first.

    The gap cost splits into one term for the preceding match and one for the following match. A
    sweep over the text can therefore find each match's best predecessor as a prefix maximum over
    source positions.
    """
    matches = sorted(matches)
    if len(matches) < 2:
        yield from ([match] for match in matches)
        return
    starts, ends, source_starts, source_ends, _ = zip(*matches)
    positions = sorted(set(source_ends))
    indices_by_end = iter(sorted(range(len(matches)), key=ends.__getitem__))
    tree = MaxFenwickTree(len(positions))
    scores = []
    predecessors = []
    pending = next(indices_by_end)
    for start, end, source_start in zip(starts, ends, source_starts):
        while ends[pending] <= start:
            adjusted_score = scores[pending] + gap_cost * (
                ends[pending] + source_ends[pending]
            )
            tree.offer(
                bisect_left(positions, source_ends[pending]), (adjusted_score, pending)
            )
            pending = next(indices_by_end)
        adjusted_score, index = tree.best(bisect_right(positions, source_start))
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(end - start + gain if gain > 0 else end - start)
        predecessors.append(index if gain > 0 else None)
    unused = set(range(len(matches)))
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _merge_across_gap(before: Match, after: Match) -> Match | None:
    """Merge two segments, or return None if the gap is too long or the merged score is negative."""
    gap = max(after.start - before.end, after.source_start - before.source_end)
    edits = before.edits + gap + after.edits
    if gap > MAX_GAP_WORDS or (EDIT_COST + 1) * edits > after.end - before.start:
        return None
    return Match(before.start, after.end, before.source_start, after.source_end, edits)


def align_chain(
    text: memoryview,
    source: memoryview,
    chain: Iterable[Match],
    extend: Callable[[memoryview, memoryview], tuple[int, int, int]] = extend,
) -> list[Match]:
    """Return a chain's aligned passages, extending each match not yet covered in both directions."""
    passages: list[Match] = []
    for start, end, source_start, source_end, _ in chain:
        last = passages[-1] if passages else None
        if last and end <= last.end:
            continue
        left_len, source_left_len, left_edits = extend(
            text[:start][::-1], source[:source_start][::-1]
        )
        right_len, source_right_len, right_edits = extend(
            text[end:], source[source_end:]
        )
        source_span = source_start - source_left_len, source_end + source_right_len
        segment = Match(
            start - left_len, end + right_len, *source_span, left_edits + right_edits
        )
        in_order = (
            last and source_start >= last.source_end and segment.start > last.start
        )
        overlaps = (
            last and segment.start < last.end and segment.source_start < last.source_end
        )
        if in_order and not overlaps and (merged := _merge_across_gap(last, segment)):
            passages[-1] = merged
        else:
            passages.append(segment)
    return passages
