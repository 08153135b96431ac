"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Training counts words, then the highest-order n-grams. Each lower order is derived from the one
above with another shuffle. Every shuffle is pre-aggregated map-side and partitioned by the hash of
the full n-gram, so frequent words and contexts do not cause skew. No n-grams are pruned. Counts are
written as sorted hash arrays to the shared checkpoint directory. Scoring is a single pass with no
shuffle, in which workers memory-map those arrays.

Text is split on ASCII whitespace, with A to Z lowercased. Each text is padded with ``order - 1``
start tokens and one end token, which counts as a regular token. All out-of-vocabulary words share
one extra vocabulary entry. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazardlake.llm.arrays import (
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    row_hashes,
    run_bounds,
)
from hazardlake.llm.blocks import (
    BLOCK_SCHEMA,
    ShardRouter,
    decode_blocks,
    assign_shards,
)
from hazardlake.llm.frames import (
    Batches,
    Output,
    map_partitions,
    map_texts,
    estimate_shard_count,
    iter_text_chunks,
    select_texts,
)
from hazardlake.llm.hash_arrays import ShardedHashTable
from hazardlake.llm.words import Words
from hazardlake.session import get_checkpoint_dir
from hazardlake.sources.arrow_files import locate

# A task holds one shard in memory at a time, so the shard count scales with corpus size.
TOKENS_PER_SHARD = 600_000
TEXT_BYTES_PER_VOCABULARY_SHARD = 32 << 20
# Discounts for counts 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_CHUNK_BYTES = 6 << 20
# Word counts are pre-aggregated over this many smaller chunks before the shuffle.
_CHUNKS_PER_WORD_COUNT = 32
# Word id 0 is reserved for out-of-vocabulary words.
_START, _FIRST_WORD = 1, 2
_END_HASH = np.uint64(0)
# Each n-gram stores its own count plus four statistics as a context: the sum of its successors'
# counts, that sum over successors with count > 1, and the number of successors with count 2 and 3+.
_NUM_COUNT_COLUMNS = 5
# Reserved shard for summary rows. Each written shard emits one with its order, its shard id and
# the number of its n-grams with counts 1 to 4.
_SUMMARY_SHARD = -1
_METADATA_FILE = "model.json"

SCORE_SCHEMA = """doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
    perplexity double"""


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, including each text's end token, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes(), words.offsets[1:], _END_HASH)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _numbered(vocabulary: ShardedHashTable, hashes: np.ndarray) -> list[np.ndarray]:
    """Look up the word id and training count of each token."""
    inverse, unique_hashes = pd.factorize(hashes)
    return [column[inverse] for column in vocabulary.lookup(unique_hashes)]


def _pad_with_start_tokens(
    word_ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text; return the padded ids and the input tokens' positions."""
    padded_ids = np.insert(word_ids, np.repeat(offsets[:-1], order - 1), _START)
    cumulative_padding = (order - 1) * np.arange(1, len(offsets))
    return padded_ids, concat_ranges(
        offsets[:-1] + cumulative_padding, np.diff(offsets)
    )


def _count_vocabulary(
    texts: DataFrame, folder: str
) -> tuple[ShardedHashTable, int, int]:
    """Write each word's id and count; return the table, token count and vocabulary size."""
    table = ShardedHashTable(
        folder,
        estimate_shard_count(texts, TEXT_BYTES_PER_VOCABULARY_SHARD),
        2,
        kept_bits=64,
    )
    router = ShardRouter(table.shards)

    def count_words(batches: Batches) -> Output:
        token_hashes = (
            _hash_tokens(chunk["text"])[0] for chunk in iter_text_chunks(batches)
        )
        chunk_counts = (
            np.unique(hashes, return_counts=True) for hashes in token_hashes
        )
        while partial_counts := list(islice(chunk_counts, _CHUNKS_PER_WORD_COUNT)):
            hashes, counts = map(np.concatenate, zip(*partial_counts))
            hashes, _, (counts,) = _sum_by_key(hashes, [], [counts])
            yield router.send(assign_shards(hashes, router.shards), [hashes, counts])

    def write_shard(shard: int, received: np.ndarray) -> Output:
        hashes, counts = received
        keys, _, (counts,) = _sum_by_key(hashes.view(np.uint64), [], [counts])
        # Give frequent words small ids, which take fewer bytes in the n-gram shuffles.
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write(
            shard, keys, np.stack([_FIRST_WORD + ranks * table.shards + shard, counts])
        )
        yield [shard], [counts.sum()], [len(keys)]

    blocks = map_partitions(texts, count_words, BLOCK_SCHEMA)
    shard_stats = router.receive(
        blocks, write_shard, "shard bigint, tokens bigint, words bigint"
    )
    shards, token_counts, vocab_sizes = (
        column.to_pylist() for column in shard_stats.toArrow().columns
    )
    return _mark_absent_shards(table, shards), sum(token_counts), sum(vocab_sizes)


def _mark_absent_shards(
    table: ShardedHashTable, written_shards: Sequence[int]
) -> ShardedHashTable:
    return replace(
        table, absent=frozenset(range(table.shards)).difference(written_shards)
    )


def _sum_by_key(
    keys: np.ndarray, words: Sequence[np.ndarray], value_columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sort rows by key and sum ``value_columns`` over adjacent rows with the same key and words."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order], *(word[order] for word in words))
    first_indices = order[bounds[:-1]]
    sums = [segment_sums(column[order], bounds) for column in value_columns]
    return keys[first_indices], [word[first_indices] for word in words], sums


def _combine_and_send_counts(
    words: Sequence[np.ndarray], stats: Sequence[np.ndarray], router: ShardRouter
) -> Sequence:
    """Pre-aggregate count statistics by n-gram and route them to their shards."""
    hashes = row_hashes(*words)
    # Sort by first word, then by hash, so the first word column compresses well.
    _, words, stats = _sum_by_key(
        words[0].view(np.uint64) << 28 | hashes >> 36, words, stats
    )
    return router.send(
        assign_shards(row_hashes(*words), router.shards), [*words, *stats]
    )


def _send_summaries(columns: Sequence, router: ShardRouter) -> Sequence:
    columns = np.array(columns, np.int64).reshape(len(columns), -1)
    return router.send(np.full(columns.shape[1], _SUMMARY_SHARD), columns)


def _derive_lower_order_counts(
    words: Sequence[np.ndarray], counts: np.ndarray, highest: bool
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return count statistics for each n-gram's suffix (continuation count + 1) and its context.

    At the highest order, counts are raw occurrences, so a context's total equals its occurrences
    as a suffix. Suffix rows therefore carry the totals, and the many singleton n-grams need no
    context row. The exception is a context of only start tokens, which is never a suffix.
    """
    is_repeated = counts > 1
    total_from_suffix = highest & (words[-2] != _START)
    zeros = np.zeros(len(counts), bool)
    context_indices = np.flatnonzero(is_repeated | ~total_from_suffix)
    suffix = [*words[1:], ~zeros, counts * highest, zeros, zeros, zeros]
    successor_stats = [
        counts * ~total_from_suffix,
        counts * is_repeated,
        counts == 2,
        counts >= 3,
    ]
    context = [*words[:-1], zeros, *successor_stats]
    columns = [
        np.concatenate([suffix_col, context_col[context_indices]])
        for suffix_col, context_col in zip(suffix, context)
    ]
    return columns[:-_NUM_COUNT_COLUMNS], columns[-_NUM_COUNT_COLUMNS:]


def _write_order_shard(
    tables: Sequence[ShardedHashTable],
    order: int,
    onward: ShardRouter,
    shard: int,
    received: np.ndarray,
) -> Output:
    """Write one shard of the table for ``order`` and emit its counts for the next lower order."""
    if shard == _SUMMARY_SHARD:
        yield _send_summaries(received, onward)
        return
    words, stats = np.split(received, [order])
    keys, words, stats = _sum_by_key(row_hashes(*words), words, stats)
    tables[order - 1].write(shard, keys, np.stack(stats))
    # Start tokens only occur as context, so they have no count of their own.
    has_count = stats[0] > 0
    words, counts = [word[has_count] for word in words], stats[0][has_count]
    del received, keys, stats
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)
    yield _send_summaries([order, shard, *counts_of_counts[1:5]], onward)
    if order == 1:
        successor_counts = [*counts_of_counts[1:3], counts_of_counts[3:].sum()]
        yield _send_summaries([0, shard, counts.sum(), *successor_counts], onward)
    else:
        yield _combine_and_send_counts(
            *_derive_lower_order_counts(words, counts, highest=order == len(tables)),
            onward,
        )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n1, n2, *_ = counts_of_counts
    if not all(counts_of_counts):
        return list(FALLBACK_DISCOUNTS)
    ratio = n1 / (n1 + 2 * n2)
    estimates = (
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return [
        estimate if estimate > 0 else fallback
        for estimate, fallback in zip(estimates, FALLBACK_DISCOUNTS)
    ]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model's table locations (``tables`` starts at order 1) and global statistics."""

    vocabulary: ShardedHashTable
    tables: list[ShardedHashTable]
    discounts: list[list[float]]
    empty_context: list[int]
    train_tokens: int
    distinct_tokens: int

    def save(self, folder: str) -> None:
        """Write the model metadata to ``folder`` so another session can load it."""
        filesystem, fs_path = locate(folder)
        filesystem.create_dir(fs_path)
        with filesystem.open_output_stream(f"{fs_path}/{_METADATA_FILE}") as sink:
            sink.write(json.dumps(asdict(self), default=sorted).encode())

    @classmethod
    def load(cls, folder: str) -> KneserNeyModel:
        """Load the model most recently saved to ``folder``."""
        filesystem, fs_path = locate(folder)
        with filesystem.open_input_stream(f"{fs_path}/{_METADATA_FILE}") as source:
            metadata = json.loads(source.read())
        vocabulary, *tables = (
            ShardedHashTable(**table | {"absent": frozenset(table["absent"])})
            for table in (metadata.pop("vocabulary"), *metadata.pop("tables"))
        )
        return cls(vocabulary, tables, **metadata)

    def _probabilities(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each token's probability given its context, interpolating from order 0 up."""
        padded_ids, positions = _pad_with_start_tokens(
            word_ids, offsets, len(self.tables)
        )
        probability = np.full(len(positions), 1 / (self.distinct_tokens + 1))
        context_total, *successor_counts = self.empty_context
        backoff_mass = np.dot(self.discounts[0], successor_counts)
        for order, (table, discounts) in enumerate(zip(self.tables, self.discounts), 1):
            keys = row_hashes(
                *(np.roll(padded_ids, lag) for lag in reversed(range(order)))
            )
            stats = table.lookup(keys)
            count = stats[0][positions]
            discounted = count - np.array([0, *discounts])[np.minimum(count, 3)]
            interpolated = (discounted + backoff_mass * probability) / np.maximum(
                context_total, 1
            )
            probability = np.where(context_total > 0, interpolated, probability)
            if order < len(self.tables):
                successor_counts = (stats[1] - stats[2], *stats[3:])
                discount_sums = sum(
                    d * n for d, n in zip(self.discounts[order], successor_counts)
                )
                context_total = stats[1][positions - 1]
                backoff_mass = discount_sums[positions - 1]
            del stats
        return probability

    def _score_chunk(self, chunk: pa.RecordBatch) -> Sequence:
        hashes, offsets = _hash_tokens(chunk["text"])
        word_ids, counts = _numbered(self.vocabulary, hashes)
        num_tokens = np.diff(offsets)
        num_known = segment_sums(counts > 0, offsets)
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        base_score = np.bincount(
            offsets_to_segment_ids(offsets), np.log10((counts + 1) / smoothed_total)
        )
        del hashes, counts
        log_probs = np.log10(self._probabilities(word_ids, offsets))
        score = np.bincount(offsets_to_segment_ids(offsets), log_probs)
        return (
            chunk["doc_id"],
            num_tokens,
            num_known,
            base_score,
            score,
            10 ** (-score / num_tokens),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability (``score``) and ``perplexity`` of each row's full text.

        ``n_known`` is how many of the ``n_tokens`` were seen in training. ``base_score`` is a
        baseline: the log10 probability under a unigram model with add-one smoothing. A null or
        empty text is scored as just the end token. Duplicate rows and rows with a null id are
        scored normally; other columns are ignored.
        """
        return map_texts(
            select_texts(docs), self._score_chunk, SCORE_SCHEMA, _CHUNK_BYTES
        )


def fit(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KneserNeyModel:
    """Fit a model on all n-grams in ``docs``. Rows are not deduplicated.

    Arrays are written to a new subdirectory of ``folder`` (default: the checkpoint directory),
    which must be accessible to all workers. With empty input, every token gets probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    model_name = f"language-model-{uuid.uuid4().hex}"
    model_dir = f"{folder or get_checkpoint_dir(docs.sparkSession)}/{model_name}"
    texts = select_texts(docs).select("text")
    vocabulary, num_tokens, vocab_size = _count_vocabulary(texts, f"{model_dir}/words")

    def create_table(n: int) -> ShardedHashTable:
        num_shards = max(1, math.ceil(num_tokens / tokens_per_shard))
        # Unigrams arrive pre-aggregated, so an eighth of the shards is enough.
        num_shards = math.ceil(num_shards / 8) if n == 1 else num_shards
        return ShardedHashTable(
            f"{model_dir}/order-{n}",
            num_shards,
            1 if n == order else _NUM_COUNT_COLUMNS,
        )

    tables = [create_table(n) for n in range(1, order + 1)]
    # One router per order. Order 0 only receives summary rows.
    routers = [ShardRouter(1), *(ShardRouter(table.shards) for table in tables)]

    def count_ngrams(chunk: pa.RecordBatch) -> Sequence:
        hashes, offsets = _hash_tokens(chunk["text"])
        padded_ids, positions = _pad_with_start_tokens(
            _numbered(vocabulary, hashes)[0], offsets, order
        )
        ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
        return _combine_and_send_counts(
            ngrams, [np.ones(len(positions), bool)], routers[order]
        )

    blocks = map_texts(texts, count_ngrams, BLOCK_SCHEMA, _CHUNK_BYTES)
    for n in range(order, 0, -1):
        write_shard = partial(_write_order_shard, tables, n, routers[n - 1])
        blocks = routers[n].receive(blocks, write_shard, BLOCK_SCHEMA)
    summaries = (
        decode_blocks(blocks.toArrow().to_batches())
        if num_tokens
        else np.zeros((6, 0), int)
    )
    empty_context_summary, *order_summaries = (
        summaries[1:, summaries[0] == n] for n in range(order + 1)
    )
    model = KneserNeyModel(
        vocabulary,
        [
            _mark_absent_shards(table, summary[0].tolist())
            for table, summary in zip(tables, order_summaries)
        ],
        [
            _estimate_discounts(summary[1:].sum(axis=1).tolist())
            for summary in order_summaries
        ],
        empty_context_summary[1:].sum(axis=1).tolist(),
        num_tokens,
        vocab_size,
    )
    model.save(folder or model_dir)
    return model
