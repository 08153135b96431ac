"""Tokenize a batch of texts into words and word n-grams without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazardlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    span_hashes,
)

WHITE_SPACE = b"\t\n\x0b\x0c\r "
DIGITS = string.digits.encode()
PUNCTUATION = string.punctuation.encode()


def build_byte_class_table(separators: bytes, apart: bytes = b"") -> bytes:
    """Build a lookup table where ``separators`` end words and runs of ``apart`` form their own."""
    return bytes(
        0 if byte in separators else 2 if byte in apart else 1 for byte in range(256)
    )


WHITE_SPACE_BYTE_CLASSES = build_byte_class_table(WHITE_SPACE)


def _find_token_bounds(
    data: bytes, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of same-class bytes, excluding separators."""
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    bounds = run_bounds(byte_classes)
    token_runs = np.flatnonzero(byte_classes[bounds[:-1]])
    return bounds[token_runs], bounds[token_runs + 1]


def _find_white_space_token_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Whitespace-only version of ``_find_token_bounds``, where starts and ends alternate."""
    codes = np.frombuffer(data, np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    return bounds[::2], bounds[1::2]


@dataclass(frozen=True)
class Words:
    """Words for a batch of texts, stored as byte ranges into ``data``.

    Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``, and starts at byte
    offset ``origins[i]``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: bytes = WHITE_SPACE_BYTE_CLASSES
    ) -> Words:
        """Split non-null texts into maximal runs of same-class bytes."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(texts, empty, space)
        origins = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = padded.buffers()[2].to_pybytes()[: origins[-1]] if len(texts) else b""
        starts, ends = (
            _find_white_space_token_bounds(data)
            if class_table == WHITE_SPACE_BYTE_CLASSES
            else _find_token_bounds(data, class_table)
        )
        return cls(data, origins, starts, ends, np.searchsorted(starts, origins))

    def cut_between(self, before: bytes, after: bytes) -> Words:
        """Split words further wherever a byte in ``before`` is followed by a byte in ``after``."""
        class_table = bytes(
            (byte in before) + 2 * (byte in after) for byte in range(256)
        )
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        split_points = (
            np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
        )
        bounds = (np.append(bound, split_points) for bound in (self.starts, self.ends))
        starts, ends = (np.sort(bound, kind="stable") for bound in bounds)
        return Words(
            self.data, self.origins, starts, ends, np.searchsorted(starts, self.origins)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(np.frombuffer(self.data, np.uint8), self.starts, self.ends)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased, whitespace-delimited words, and per-text offsets."""
    words = Words.of(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all n-grams of ``size`` words within each text, and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    return span_hashes(hashes, starts, starts + size), lengths_to_offsets(counts)
