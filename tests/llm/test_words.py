"""Tests for word splitting, hashing, blocks and memory-mapped arrays against Python references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from hazardlake.llm import hash_arrays
from hazardlake.llm.blocks import (
    MAX_FAN_OUT,
    ShardRouter,
    decode_block,
    assign_shards,
    encode_blocks,
)
from hazardlake.llm.words import Words, hash_lowercase_words, ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    reference_token_ids,
    word_encoder,
)

fast_settings = settings(deadline=None, database=None, derandomize=True)


@fast_settings
@given(st.lists(st.text(alphabet="ab \n\x00é😀 ", max_size=20), min_size=1, max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    words = Words.of(pa.array(["skipped", *texts]).slice(1))
    distinct_words, indices = words.distinct()
    actual = distinct_words.take(indices).to_pylist()
    assert actual == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


def test_ngram_hashes_are_position_independent_and_respect_text_boundaries():
    filler = TextGenerator(1).text(60_000) + " " + "w" * 400_000
    hashes, offsets = ngrams(
        *hash_lowercase_words(pa.array(["a b c", "b", f"{filler} A B C", "c b a"])), 3
    )
    assert np.diff(offsets).tolist() == [1, 0, 60_002, 1]
    assert hashes[0] == hashes[-2] != hashes[-1]


def test_per_word_encoding_matches_full_text_encoding():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [TextGenerator(2).text(3_000)]
    for _ in ("fresh", "remembered"):
        ids, offsets = word_encoder().encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts)


@fast_settings
@given(
    st.lists(
        st.sampled_from(
            [*"aJs'.|<=1 …éΣ\u030c\u0338", "<|endoftext|>", "<|ENDOFTEXT|>"]
        )
    )
)
def test_per_word_encoding_handles_uppercase_combining_marks_and_punctuation(parts):
    text = "".join(parts)
    assert [word_encoder().encode(pa.array([text]))[0].tolist()] == reference_token_ids(
        [text]
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), *[st.integers(-(2**63), 2**63 - 1)] * 2),
        min_size=1,
    )
)
def test_block_encoding_round_trips_rows(records):
    shards, *columns = np.array(sorted(records)).T
    shard_blocks = zip(*encode_blocks(shards, columns))
    actual = [
        (shard, *row)
        for shard, block in shard_blocks
        for row in decode_block(block).T.tolist()
    ]
    assert actual == sorted(records)


def test_batch_fan_out_is_bounded_for_large_shard_counts():
    hashes = np.random.default_rng(4).integers(2**64, size=100_000, dtype=np.uint64)
    addresses, _ = ShardRouter(10**6).send(assign_shards(hashes, 10**6), [hashes])
    assert 100 < len(addresses) <= MAX_FAN_OUT


@pytest.mark.parametrize("kept_bits", [32, 64])
@pytest.mark.parametrize("mounted", [True, False])
def test_hash_table_lookup_matches_only_stored_keys(
    tmp_path, monkeypatch, kept_bits, mounted
):
    if not mounted:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "locate", lambda path: (remote_fs, path[len("file:/") :])
        )
        monkeypatch.setattr(
            hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
        )
    rng = np.random.default_rng(3)
    keys, missing_keys = np.sort(rng.integers(2**64, size=(2, 5_000), dtype=np.uint64))
    values = rng.integers(1, 2**40, size=(2, len(keys)))
    table = hash_arrays.ShardedHashTable(f"file:{tmp_path}/table", 3, 2, kept_bits)
    for shard in range(3):
        shard_mask = assign_shards(keys, 3) == shard
        table.write(shard, keys[shard_mask], values[:, shard_mask])
    assert (table.lookup(keys[::-1]) == values[:, ::-1]).all()
    assert not table.lookup(missing_keys).any()
