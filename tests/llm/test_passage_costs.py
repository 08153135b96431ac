"""Tests for the disk usage and compute cost of duplicate passage search, using synthetic texts."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hazardlake.llm import later_holders, seeds, substring_dedup
from hazardlake.llm.alignment import ExtensionCache, extend
from hazardlake.llm.arrays import sliding_hashes, argsort_rows
from hazardlake.llm.frames import map_groups, settled, select_texts
from hazardlake.llm.words import Words, ngrams
from tests.llm.support import TextGenerator, make_corpus
from tests.support import rows


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
    sizes = {}
    for file in (
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def test_cleans_up_shuffle_files_of_completed_steps(spark, tmp_path):
    generator = TextGenerator(1)
    path = str(tmp_path / "documents")
    passage = generator.text(60)
    make_corpus(
        spark, [(n, f"{passage} {generator.text(20_000)}") for n in range(3)]
    ).write.parquet(path)
    sizes_before = get_shuffle_file_sizes(spark)
    passages_df = substring_dedup.find_passages(spark.read.parquet(path))
    leftover_sizes = [
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in sizes_before
    ]
    assert sum(leftover_sizes) < 50_000
    assert rows(passages_df) == [(n, 0, 0, 60, 0, 60, 0) for n in (1, 2)]


def test_partitioned_search_matches_single_pass_search(spark, monkeypatch):
    generator, partition_dfs = TextGenerator(2), []
    words = generator.words(200)
    texts_df = select_texts(
        make_corpus(
            spark, [(n, " ".join(generator.edited(words, 9))) for n in range(30)]
        )
    )
    monkeypatch.setattr(
        seeds, "settled", lambda df: partition_dfs.append(df) or settled(df)
    )

    def collect_matches(anchors_df):
        return seeds.merge_anchors(np.array(rows(anchors_df)).T).tolist()

    shapes = [seeds.SeedShape(5, 1), seeds.SeedShape(33, 18)]
    assert collect_matches(
        seeds.find_anchors_by_partition(texts_df, shapes, 40)
    ) == collect_matches(seeds.find_anchors(texts_df, shapes, 1))
    assert len(partition_dfs) == 2
    batch = pa.record_batch({"doc_id": [1], "text": [generator.text(2_000)]})
    partition_sizes = [
        seeds._seeds(batch, shapes, seeds.SeedPartition(n, 2)).shape[1]
        for n in range(2)
    ]
    assert sum(partition_sizes) == seeds._seeds(batch, shapes).shape[1]
    assert max(partition_sizes) < 0.55 * sum(partition_sizes)


def find_passages(windows):
    offsets = {
        "start": 0,
        "gap_start": 0,
        "gap_end": 0,
        "open_start": 20,
        "open_end": 60,
    }
    records = [
        {"doc_id": doc_id, "hashes": np.uint32(words).tobytes(), **offsets}
        for doc_id, words in enumerate(windows)
    ]
    return list(
        later_holders.find_passages_for_key(
            pa.Table.from_pylist(records), substring_dedup.SHORT_SEEDS, 50
        )
    )


def generate_edited_copies(seed, count):
    rng = np.random.default_rng(seed)
    original = np.resize(rng.integers(1, 99, rng.choice([3, 13, 90])), 90).tolist()
    for _ in range(count):
        words = list(original)
        for pos in rng.integers(90, size=rng.integers(10, 25)):
            words[pos : pos + rng.integers(2)] = rng.integers(1, 300, rng.integers(2))
        yield words


def test_skips_alignment_for_candidates_with_low_word_overlap(monkeypatch):
    aligned_pairs = []
    monkeypatch.setattr(
        later_holders, "align_chain", lambda *pair: aligned_pairs.append(pair) or []
    )
    windows = [
        [*range(1, 21), *range(100 * n, 100 * n + 30), *range(21, 41)]
        for n in range(1, 40)
    ]
    assert find_passages(windows) == aligned_pairs == []


def test_candidate_pruning_preserves_all_passages(monkeypatch):
    pruned_results = [
        find_passages(generate_edited_copies(seed, 8)) for seed in range(20)
    ]
    assert sum(map(len, pruned_results)) > 20

    def filter_by_shared_seed(index, window_id, candidates, _):
        return [
            candidate for candidate in candidates if index.matches(window_id, candidate)
        ]

    monkeypatch.setattr(later_holders._WindowIndex, "_may_cut", filter_by_shared_seed)
    assert [
        find_passages(generate_edited_copies(seed, 8)) for seed in range(20)
    ] == pruned_results


def test_cached_extensions_match_uncached():
    cache = ExtensionCache()
    for seed in range(6):
        text, source = (
            memoryview(np.uint32(words[:30] * 4))
            for words in generate_edited_copies(seed, 2)
        )
        for start in range(121):
            pair = text[start:], source[start % 30 :]
            assert cache(*pair) == extend(*pair)


def test_windows_without_open_key_are_not_materialized(spark, monkeypatch):
    text = TextGenerator(3).text(1_000)
    window_counts = []

    def record_window_counts(df, key, func, schema, *args):
        result_df = map_groups(df, key, func, schema, *args)
        if schema == later_holders.WINDOW_SCHEMA:
            window_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(substring_dedup, "map_groups", record_window_counts)
    passages_df = substring_dedup.find_passages(
        make_corpus(spark, [(n, text) for n in range(10)])
    )
    assert rows(passages_df) == [(n, 0, 0, 1_000, 0, 1_000, 0) for n in range(1, 10)]
    assert window_counts == [0]


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_filtering_bundles_returns_all_windows_with_open_key(batch_size):
    windows = np.random.default_rng(4).integers(-60, 60, (8, 300))
    windows[4:] = np.outer([1, 2, 3, 4], np.arange(300) % 9 == 0)
    bundles = [
        pa.table(list(columns), names=["bucket", "closed", "windows"])
        for chunk in np.hsplit(windows, 5)
        for columns in later_holders.bundle_windows(chunk, 4)
    ]
    table = pa.concat_tables(bundles).sort_by("closed")
    actual = []
    for bucket in range(4):
        batches = table.filter(table["bucket"].to_numpy() == bucket).to_batches(
            batch_size
        )
        actual += np.hstack(list(later_holders.filter_by_open_keys(batches))).T.tolist()
    assert sorted(actual) == sorted(
        windows.T[np.isin(windows[0], windows[0, ::9])].tolist()
    )


def test_extension_stops_early_when_no_shared_bigram_remains():
    lookups = []

    class TrackingList(list):
        def __getitem__(self, index):
            lookups.append(index)
            return super().__getitem__(index)

    text = [1, 2, 3, *range(10, 90)]
    source = [1, 2, 3, *range(11, 90, 2)]
    assert extend(TrackingList(text), source) == (3, 3, 0)
    assert len(lookups) < 10


def test_extension_spans_isolated_matches_up_to_drop_threshold():
    text = [*range(1, 100)]
    for num_edits, expected in {11: (99, 99, 11), 12: (0, 0, 0)}.items():
        assert (
            extend(text, [-n if n % 2 and n < 2 * num_edits else n for n in text])
            == expected
        )


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_argsort_rows_is_stable_for_any_column_range(count):
    rng = np.random.default_rng(count)
    column_values = [
        [-(2**63), -1, 0, 2**63 - 1],
        [7],
        [-3, 0, 5],
        [0, 2**40, 2**40 + 1],
    ]
    columns = [rng.choice(values, count) for values in column_values]
    assert argsort_rows(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 33, 50])
def test_sliding_hashes_match_ngram_hashes(size):
    for count in (0, size - 1, size, 200):
        words = np.random.default_rng(count).integers(
            2**64, size=count, dtype=np.uint64
        )
        expected, _ = ngrams(words, np.array([0, count]), size)
        assert sliding_hashes(words, size).tolist() == expected.tolist()


def test_seeds_differing_only_in_low_bits_are_not_linked():
    hashes = [-7, 9, 8, 9, -8, 8]
    doc_ids = [1, 6, 3, 2, 5, 4]
    first_indices, links = seeds._link_to_first_occurrence(
        np.array([hashes, doc_ids, [0] * 6, [5] * 6])
    )
    assert first_indices.tolist() == [2, 3, 4, 0]
    assert links.T.tolist() == [[4, 0, 5, 3, 0], [6, 0, 5, 2, 0]]


def test_splits_words_on_ascii_whitespace_only():
    text = "".join(f"a{chr(code)}" for code in range(256))
    words = Words.of(pa.array(["", text, " "]))
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == text.encode().split()
