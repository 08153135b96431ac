"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013).
Shards of the labelled data are trained in parallel and their weights averaged. Scoring is one pass
without a shuffle: a sparse dot product of each text's features with a fixed-size weight vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from hazardlake.llm.arrays import mix64, offsets_to_segment_ids
from hazardlake.llm.frames import (
    Batches,
    Output,
    map_groups,
    map_texts,
    iter_text_chunks,
    select_texts,
)
from hazardlake.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    Words,
    build_byte_class_table,
    ngrams,
)
from hazardlake.session import checkpoint

EXAMPLES_PER_SHARD = 2_000
# Added to the word count in the term frequency denominator to down-weight very short texts.
SMOOTHING_WORDS = 16

_WORDS_AND_PUNCTUATION = build_byte_class_table(WHITE_SPACE, apart=PUNCTUATION)
_BYTE_SHAPES = np.array(
    [
        (
            1
            if byte.isupper()
            else 2 if byte.isdigit() else 3 if byte in PUNCTUATION else 0
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint64,
)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hash n-grams of up to ``longest`` words into ``2 ** bits`` features.

    A run of punctuation counts as a word. Each n-gram is hashed twice: by its text, and by its word
    shapes, which lets the model generalize to unseen words. A feature's value is the square root
    of its frequency, so that a few informative words can outweigh many common ones.
    """

    bits: int = 20
    longest: int = 2

    @property
    def bias(self) -> int:
        """Index of the bias feature, which follows the hashed features and is 1 for every text."""
        return 1 << self.bits

    def matrix(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as COO arrays (text, feature, value), sorted by text."""
        words = Words.of(texts, _WORDS_AND_PUNCTUATION)
        word_hashes = words.hashes()
        hashed_ngrams = [
            ngrams(unigrams, words.offsets, size)
            for unigrams in (word_hashes, _compute_word_shapes(words, word_hashes))
            for size in range(1, self.longest + 1)
        ]
        flat_indices = [
            offsets_to_segment_ids(offsets) << self.bits
            | (hashes >> (64 - self.bits)).view(np.int64)
            for hashes, offsets in hashed_ngrams
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        lengths = np.diff(words.offsets) + SMOOTHING_WORDS
        return rows, flat_indices & (self.bias - 1), np.sqrt(counts / lengths[rows])

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature indices and their values, including the bias."""
        rows, features, values = self.matrix(texts)
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(texts) + 1))):
            row_values = np.append(values[start:end], 1).astype(np.float32)
            yield np.append(features[start:end], self.bias), row_values


def _compute_word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[words.offsets] = 0
    first_class = _BYTE_SHAPES[data[words.starts]]
    last_class = _BYTE_SHAPES[data[words.ends - 1]]
    return mix64(1 + first_class + 4 * last_class + 16 * is_repeat[:-1])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader with per-feature learning rates and an elastic net penalty."""

    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 10

    def _leader(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def weights(self, examples: Sequence[Example], num_features: int) -> np.ndarray:
        """Fit weights with online updates, processing the examples in order."""
        linear = np.zeros(num_features)
        squared_grads = np.zeros(num_features)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_linear = linear[indices]
                old_squared = squared_grads[indices]
                weights = self._leader(old_linear, old_squared)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_squared = old_squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha
                linear[indices], squared_grads[indices] = (
                    old_linear + gradient - sigma * weights,
                    new_squared,
                )
        return self._leader(linear, squared_grads)


@dataclass(frozen=True)
class QualityModel:
    """Trained logistic regression model with one weight per feature."""

    features: NgramFeatureHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

        Texts are not truncated; null and empty texts are scored from the bias alone. Duplicates
        and rows with a null id are scored like any other, and other columns are ignored.
        """
        hasher = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_chunk(chunk: pa.RecordBatch) -> Sequence:
            rows, indices, values = hasher.matrix(chunk["text"])
            dot_products = np.bincount(
                rows, broadcast_weights.value[indices] * values, chunk.num_rows
            )
            return chunk["doc_id"], _sigmoid(
                dot_products + broadcast_weights.value[hasher.bias]
            )

        return map_texts(select_texts(docs), score_chunk, "doc_id bigint, score double")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    hasher: NgramFeatureHasher = NgramFeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id`` and ``label_col``).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Documents are
    deduplicated by id, keeping the lexicographically greatest text, and excluded if their labels
    are null or conflict. With no training examples, every text scores 0.5.
    """
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    )
    sample = checkpoint(
        typed_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(select_texts(docs).select("doc_id"), "doc_id", "semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    num_shards = max(1, math.ceil(sample.count() / EXAMPLES_PER_SHARD))
    examples = (
        select_texts(docs)
        .join(broadcast(sample), "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("shard", pmod("draw", lit(num_shards)))
    )

    def train_shard(_: int, batches: Batches) -> Output:
        shard_examples = [
            (*vector, label)
            for chunk in iter_text_chunks(batches)
            for vector, label in zip(
                hasher.vectors(chunk["text"]), chunk["label"].to_pylist()
            )
        ]
        shard_weights = optimizer.weights(shard_examples, hasher.bias + 1)
        nonzero_idx = np.flatnonzero(shard_weights)
        yield nonzero_idx, shard_weights[nonzero_idx] / num_shards

    partial_weights = map_groups(
        examples, "shard", train_shard, "feature bigint, weight double", ["draw"]
    )
    averaged = (
        partial_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(hasher.bias + 1)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(hasher, weights)
