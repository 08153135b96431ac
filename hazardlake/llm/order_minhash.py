"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each word k-mer is labelled with its occurrence number, so repeats count separately. Each band of
the sketch selects the few lowest-ranked labelled k-mers under a random permutation and hashes them
in text order. Two texts collide in a band only if they share those k-mers in the same order, which
makes the sketch sensitive to edits and not just to the bag of k-mers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazardlake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    row_hashes,
    run_bounds,
    span_hashes,
)
from hazardlake.llm.words import hash_lowercase_words

_RANK_BATCH_SIZE = 1 << 22
_SELECTED_RANK_SENTINEL = np.iinfo(np.uint32).max


def rehash_repeated_shingles(shingles: np.ndarray) -> np.ndarray:
    """Assign distinct hashes to the second and later occurrences of each shingle."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    bounds = run_bounds(sorted_shingles)
    occurrences = np.empty(len(shingles), np.int64)
    rank_in_group = np.arange(len(shingles)) - bounds[offsets_to_segment_ids(bounds)]
    occurrences[np.argsort(shingles, kind="stable")] = rank_in_group
    return shingles + mix64(occurrences)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds sketches of ``bands`` hashes, each over ``picks`` shingles of ``words`` words.

    Texts with similarity ``s`` collide in a band with a probability of about ``s ** picks``. With
    the defaults, fewer than one in a million pairs with similarity 0.8 collide in no band.
    """

    words: int = 5
    picks: int = 3
    bands: int = 20
    seed: int = 0

    @cached_property
    def _permutations(self) -> np.ndarray:
        """One odd multiplier per band, each defining a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.bands, dtype="u4"
            )
            | 1
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order; a non-empty text with too few words gets one."""
        hashes, offsets = hash_lowercase_words(texts)
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        starts = concat_ranges(offsets[:-1], shingle_counts)
        ends = np.minimum(starts + self.words, np.repeat(offsets[1:], shingle_counts))
        shingles = span_hashes(hashes, starts, ends)
        return [
            shingles[start:end]
            for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist())
        ]

    def _picked(self, shingles: np.ndarray) -> np.ndarray:
        """Select each band's lowest-ranked shingles in text order, zero-padded if there are too few."""
        selected = np.zeros((self.bands, self.picks), np.uint64)
        num_selected = min(self.picks, len(shingles))
        keys = rehash_repeated_shingles(shingles).astype(np.uint32)
        bands_per_batch = max(1, _RANK_BATCH_SIZE // max(len(keys), 1))
        for start in range(0, self.bands, bands_per_batch):
            ranks = self._permutations[start : start + bands_per_batch, None] * keys
            band_idx = np.arange(len(ranks))
            positions = np.empty((num_selected, len(ranks)), np.int64)
            for min_positions in positions:
                ranks.argmin(axis=1, out=min_positions)
                ranks[band_idx, min_positions] = _SELECTED_RANK_SENTINEL
            selected[start : start + bands_per_batch, :num_selected] = shingles[
                np.sort(positions.T, axis=1)
            ]
        return selected

    def sketches(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per text; hashes from different bands never match."""
        selected = np.stack([self._picked(text_shingles) for text_shingles in shingles])
        return row_hashes(np.arange(self.bands), *np.moveaxis(selected, 2, 0)).view(
            np.int64
        )
