"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter
has a random vector of +1 and -1. An n-gram *binds* its letters by multiplying their vectors, each
rotated by its position. A text or language *bundles* its n-grams by summing them. The predicted
language is the one whose prototype has the highest cosine similarity to the text's profile.

Each n-gram is weighted by the square root of its count, rounded up, so frequent n-grams do not
dominate. All sums are integers, so results do not depend on the partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, posexplode, struct

from hazardlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    row_hashes,
    run_bounds,
)
from hazardlake.llm.frames import (
    Batches,
    Output,
    map_partitions,
    map_texts,
    select_texts,
)
from hazardlake.session import checkpoint

UNDETERMINED = "und"
# Above this cardinality the labels are not languages, and the prototypes are too big to broadcast.
MAX_LANGUAGES = 8_192

_SPACE = ord(" ")
# Bits per code point when an n-gram is packed into a single integer.
_LETTER_BITS = 21
# Block size (texts by n-grams) of the dense matrix product that builds the profiles.
_TEXT_BATCH_SIZE = 64
_NGRAM_BATCH_SIZE = 512


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.full(len(code_points), _SPACE, np.int32)
    letters = np.flatnonzero(np.char.isalpha(code_points.view("U1")))
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


@dataclass(frozen=True)
class NgramVectorSpace:
    """A vector space of ``dimensions`` (a multiple of 64) for n-grams of ``size`` (1-3) letters."""

    dimensions: int = 2048
    size: int = 3

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or not 1 <= self.size <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64, and n-grams have 1 to 3 letters"
            )

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Hash each code point to a pseudorandom vector, so no alphabet needs to be stored."""
        letter_grid, block_grid = np.meshgrid(
            letters, np.arange(self.dimensions // 64), indexing="ij"
        )
        bits = np.unpackbits(
            row_hashes(letter_grid, block_grid).astype("<u8").view(np.uint8), axis=1
        )
        return 1 - 2 * bits.view(np.int8)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's row index and code, collapsing runs of non-letters to one space."""
        joined = "".join(f" {text} " for text in texts.to_pylist())
        letters = _letter_table()[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        keep_mask = letters != _SPACE
        has_letter = np.logical_or.reduceat(keep_mask, offsets[:-1])
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = has_letter
        row_ids, letters = offsets_to_segment_ids(offsets)[keep_mask], letters[
            keep_mask
        ].astype(np.int64)
        num_ngrams = max(len(letters) - self.size + 1, 0)
        codes = sum(
            letters[i : i + num_ngrams] << (_LETTER_BITS * i) for i in range(self.size)
        )
        within_text = row_ids[:num_ngrams] == row_ids[self.size - 1 :]
        return row_ids[:num_ngrams][within_text], codes[within_text]

    def bundle(
        self,
        row_ids: np.ndarray,
        codes: np.ndarray,
        counts: np.ndarray,
        num_profiles: int,
    ) -> np.ndarray:
        """Sum weighted n-gram vectors into a profile per row. Equal ``codes`` must be adjacent."""
        bounds = run_bounds(codes)
        column_ids = offsets_to_segment_ids(bounds)
        weights = np.ceil(np.sqrt(counts))
        bit_shifts = _LETTER_BITS * np.arange(self.size)[:, None]
        ngram_letters = (codes[bounds[:-1]] >> bit_shifts) % (1 << _LETTER_BITS)
        alphabet = np.unique(ngram_letters)
        ngram_letters = np.searchsorted(alphabet, ngram_letters)
        base_vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(base_vectors, self.size - 1 - pos, axis=1)
            for pos in range(self.size)
        ]
        exact_dtype = np.float32 if weights.sum() < 1 << 24 else np.float64
        sums = np.zeros((num_profiles, self.dimensions), exact_dtype)
        for start in range(0, len(bounds) - 1, _NGRAM_BATCH_SIZE):
            letters = ngram_letters[:, start : start + _NGRAM_BATCH_SIZE]
            ngram_vectors = rotated[0][letters[0]]
            for vectors, letter in zip(rotated[1:], letters[1:]):
                ngram_vectors *= vectors[letter]
            entries = slice(bounds[start], bounds[start + len(ngram_vectors)])
            weight_matrix = np.zeros((num_profiles, len(ngram_vectors)), exact_dtype)
            weight_matrix[row_ids[entries], column_ids[entries] - start] = weights[
                entries
            ]
            sums += weight_matrix @ ngram_vectors.astype(exact_dtype)
        return sums.astype(np.float64)

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's profile. Texts without letters get a zero vector."""
        return self.bundle(*_count_row_code_pairs(*self.ngrams(texts)), len(texts))


def _count_row_code_pairs(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs and their counts, grouped by code."""
    code_ids, unique_codes = pd.factorize(codes)
    packed_pairs, counts = np.unique(code_ids << 32 | row_ids, return_counts=True)
    return packed_pairs & 0xFFFFFFFF, unique_codes[packed_pairs >> 32], counts


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted classifier with one row of ``prototypes`` for each of the sorted ``languages``."""

    space: NgramVectorSpace
    languages: list[str]
    prototypes: np.ndarray

    def _nearest(self, texts: pa.Array) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        profiles = self.space.profiles(texts)
        norms = np.linalg.norm(profiles, axis=1)
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
        best_indices = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1)
        return [
            (self.languages[index] if norm else UNDETERMINED, score)
            for index, norm, score in zip(best_indices, norms, scores.tolist())
        ]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, at least 0) per row.

        Texts are not truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties go to the first language in sorted order.
        Duplicate rows and rows with a null id are scored normally; other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_chunk(chunk: pa.RecordBatch) -> Sequence:
            predictions = []
            for start in range(0, chunk.num_rows, _TEXT_BATCH_SIZE):
                predictions += broadcast_model.value._nearest(
                    chunk["text"].slice(start, _TEXT_BATCH_SIZE)
                )
            return chunk["doc_id"], *zip(*predictions)

        return map_texts(
            select_texts(docs),
            predict_chunk,
            "doc_id bigint, lang_pred string, score double",
        )


def fit(
    docs: DataFrame, space: NgramVectorSpace = NgramVectorSpace()
) -> LanguageProfiles:
    """Fit one prototype per non-null ``lang`` from all its texts. Rows are not deduplicated."""

    def count_ngrams(chunk: pa.RecordBatch) -> Sequence:
        labels = chunk["lang"].dictionary_encode()
        row_ids, codes = space.ngrams(chunk["text"])
        label_ids, codes, counts = _count_row_code_pairs(
            labels.indices.to_numpy()[row_ids], codes
        )
        return labels.dictionary.take(label_ids), codes, counts

    def build_partial_profiles(batches: Batches) -> Output:
        for batch in batches:
            label_ids = batch["lang"].dictionary_encode().indices.to_numpy()
            for start, end in pairwise(run_bounds(label_ids)):
                codes, counts = (
                    batch[name][start:end].to_numpy() for name in ("code", "count")
                )
                profile = space.bundle(
                    np.zeros(end - start, np.int64), codes, counts, 1
                )
                yield batch["lang"].slice(start, 1), list(profile)

    labelled = (
        select_texts(docs, col("lang").cast("string"))
        .dropna(subset="lang")
        .drop("doc_id")
    )
    counts = (
        map_texts(labelled, count_ngrams, "lang string, code bigint, count bigint")
        .groupBy("lang", "code")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    prototypes = checkpoint(
        map_partitions(
            counts, build_partial_profiles, "lang string, profile array<double>"
        )
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("pos", "total")))["total"].alias("profile"))
    )
    if prototypes.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = prototypes.toArrow().sort_by("lang")
    matrix = pc.list_flatten(table["profile"]).to_numpy().reshape(-1, space.dimensions)
    return LanguageProfiles(space, table["lang"].to_pylist(), matrix)
