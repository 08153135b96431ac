"""Tests for sequence packing: scheduling against a reference round-robin, and token round trips."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from hazardlake.llm import packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus,
    reference_token_ids,
    word_encoder,
)
from tests.support import rows

EOS_TOKEN_ID = 2


def pack_records(spark, records, partitions=3, **options):
    docs_df = make_corpus(spark, records, "source string", partitions)
    return packing.pack_documents(docs_df, word_encoder(), EOS_TOKEN_ID, **options)


def round_robin(totals, weights, window_size):
    """Simulate deficit round-robin and return the queue index of each token in the stream."""
    scale, stream = 1 << packing.FRACTION_BITS, []
    remaining = list(totals)
    deficits = [0] * len(totals)
    while any(remaining):
        active_weights = np.where(np.array(remaining) > 0, weights, 0.0)
        for queue, quantum in enumerate(
            np.ceil(active_weights / active_weights.sum() * window_size * scale)
        ):
            quota, deficits[queue] = divmod(deficits[queue] + int(quantum), scale)
            stream += [queue] * min(quota, remaining[queue])
            remaining[queue] -= min(quota, remaining[queue])
    return stream


@pytest.mark.parametrize("seed", range(8))
def test_span_positions_match_reference_round_robin(seed):
    rng = np.random.default_rng(seed)
    totals = [0, 3, *rng.integers(1, 2_000, 4).tolist()]
    weights = totals if seed % 2 else rng.lognormal(0, 2, 6).tolist()
    schedule = packing.RoundRobinSchedule.plan(totals, weights, 32)
    stream = round_robin(totals, weights, 32)
    for queue in range(1, 6):
        boundaries = np.unique([0, totals[queue], *rng.integers(totals[queue], size=9)])
        _, starts, lengths, positions = schedule.turns(
            queue, boundaries[:-1], boundaries[1:]
        ).tolist()
        spans = sorted(zip(starts, positions, lengths))
        actual = [n for _, pos, length in spans for n in range(pos, pos + length)]
        assert min(lengths) > 0
        assert actual == [
            pos for pos, token_queue in enumerate(stream) if token_queue == queue
        ]


def test_packs_each_token_once_into_full_contiguous_sequences(spark):
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(20_000),
        *(generator.text(generator.randrange(80)) for _ in range(60)),
    ]
    records = [
        (n, text, generator.choice([None, "", "a", "b", "c"]))
        for n, text in enumerate(texts)
    ]
    packed_df = pack_records(spark, records, window=128, max_queues=2).checkpoint()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    for doc_id, start, length, doc_tokens, ids in rows(packed_df, *columns):
        assert (
            start == len(documents[doc_id]) < start + length <= doc_tokens
            and len(ids) == 4 * length
        )
        documents[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(documents.values()) == [
        [*ids, EOS_TOKEN_ID] for ids in reference_token_ids(texts)
    ]
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert offset == len(sequences[sequence_id])
        sequences[sequence_id] += np.frombuffer(ids, "<u4").tolist()
    assert {
        len(sequences[sequence_id]) for sequence_id in range(len(sequences) - 1)
    } == {128}
    assert rows(
        packing.assemble_sequences(packed_df, 0, 128), "sequence_id", "n_tokens", "ids"
    ) == [
        (sequence_id, len(ids), ids + [0] * (128 - len(ids)))
        for sequence_id, ids in sequences.items()
    ]


def test_sequences_match_target_mixture_regardless_of_partitioning(spark):
    generator = TextGenerator(2)
    records = [
        (n, generator.text(3), "web" if n % 5 else "books") for n in range(6_000)
    ]
    options = {"window": 100, "weights": {"web": 2, "books": 1}}
    columns = ("sequence_id", "offset", "source", "length", "doc_id")
    single_partition, multi_partition = (
        rows(pack_records(spark, records, n, **options), *columns) for n in (1, 6)
    )
    assert single_partition == multi_partition
    book_tokens = Counter()
    for sequence_id, _, source, length, _ in single_partition:
        book_tokens[sequence_id] += length * (source == "books")
    steady_state_counts = [count for count in book_tokens.values() if count][:-1]
    assert len(steady_state_counts) > 200 and set(steady_state_counts) <= {33, 34}
    assert all(
        abs(total - n * 100 / 3) < 2
        for n, total in enumerate(accumulate(steady_state_counts), 1)
    )


@pytest.mark.parametrize("tiny_sources", [0, 20])
def test_shared_queue_preserves_source_proportions(spark, tiny_sources):
    sources = [None, "", *(f"site{n}" for n in range(138))]
    records = [(n, "a " * 39, sources[n % 140]) for n in range(280)]
    records += [(-n - 1, "a a a", f"tiny{n}") for n in range(tiny_sources)]
    columns = ("sequence_id", "offset", "source", "length", "doc_id")
    window_size = 560 + tiny_sources // 5
    single_partition, multi_partition = (
        rows(pack_records(spark, records, n, window=window_size), *columns)
        for n in (1, 6)
    )
    assert single_partition == multi_partition
    tokens_by_source = defaultdict(lambda: np.zeros(single_partition[-1][0] + 1))
    for sequence_id, _, source, length, _ in single_partition:
        tokens_by_source[source][sequence_id] += length
    cumulative = sum(tokens_by_source.values()).cumsum()
    for counts in tokens_by_source.values():
        expected = counts.sum() * cumulative / cumulative[-1]
        quantum = counts.sum() * window_size / cumulative[-1]
        assert np.abs(counts.cumsum() - expected).max() <= quantum + 1


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_records(spark, [(1, "a", "s"), (1, "a", "s"), (None, None, "s")])
    assert rows(packed_df, "doc_id", "length", "sequence_id") == [
        (1, 2, 0),
        (1, 2, 0),
        (None, 1, 0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert pack_records(spark, []).isEmpty()
