"""Brute-force checks of seeding, chaining and alignment, and end-to-end deduplication tests."""

from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hazardlake.llm import seeds, substring_dedup
from hazardlake.llm.alignment import extend
from hazardlake.llm.chaining import GAP_COST, Match, align_chain, build_chains
from hazardlake.llm.frames import select_texts
from hazardlake.llm.seeds import SeedShape
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_corpus
from tests.support import rows


def deduplicate_records(spark, records, **options):
    docs_df = make_corpus(spark, records, **options)
    cleaned_df = substring_dedup.clean_texts(
        docs_df, substring_dedup.find_passages(docs_df)
    )
    return dict(rows(cleaned_df, "doc_id", "text"))


@pytest.mark.parametrize("window", [1, 3, 8])
def test_minimizers_are_window_minima_within_each_text(window):
    hashes = np.random.default_rng(1).integers(
        30, size=120, dtype=np.uint64
    ) << np.uint64(40)
    offsets = np.array([0, 0, 2, 10, 60, 120, 120])
    expected = {
        pos
        for start, end in pairwise(offsets)
        for window_start in range(start, end - window + 1)
        for pos in range(window_start, window_start + window)
        if hashes[pos] == hashes[window_start : window_start + window].min()
    }
    assert seeds.find_minimizers(hashes, offsets, window).tolist() == sorted(expected)


def test_anchors_point_to_first_occurrence_regardless_of_partitioning(spark):
    generator = TextGenerator(2)
    passage = generator.text(30)
    records = [(-n, f"{generator.text(n % 7)} {passage}") for n in range(40)]
    single_partition_rows, multi_partition_rows = (
        rows(
            seeds.find_anchors(
                select_texts(make_corpus(spark, records, partitions=n)),
                [SeedShape(6, 1)],
                n,
            )
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert single_partition_rows == sorted(
        (-n, n % 7 + k, 6, -39, 39 % 7 + k) for n in range(39) for k in range(25)
    )


def test_seed_count_is_bounded_for_repeated_bigram():
    chunk = pa.record_batch({"doc_id": [1], "text": ["tick tock " * 500]})
    assert seeds._seeds(chunk, [SeedShape(50, 1)]).shape[1] <= 2 * 1000 // 50


def chain_score(chain):
    gaps = [
        (b.start - a.end, b.source_start - a.source_end) for a, b in pairwise(chain)
    ]
    if any(min(gap) < 0 for gap in gaps):
        return -np.inf
    return sum(match.end - match.start for match in chain) - GAP_COST * sum(
        map(sum, gaps)
    )


@pytest.mark.parametrize("seed", range(10))
def test_first_chain_score_matches_brute_force_optimum(seed):
    match_params = (
        np.random.default_rng(seed).integers([0, 0, 1], [80, 80, 15], (10, 3)).tolist()
    )
    matches = sorted(Match(x, x + size, y, y + size) for x, y, size in match_params)
    best_score = max(
        chain_score(subset) for n in range(1, 11) for subset in combinations(matches, n)
    )
    chains = list(build_chains(matches))
    assert chain_score(chains[0]) == pytest.approx(best_score)
    assert sorted(sum(chains, [])) == matches


def test_extension_tolerates_edits_and_stops_where_texts_diverge():
    text = [*range(60), *range(100, 140)]
    edited = [
        *range(10),
        -1,
        *range(11, 25),
        *range(27, 45),
        -2,
        *range(45, 60),
        *range(200, 230),
    ]
    assert extend(text, edited) == (60, 59, 4)
    assert extend([], text) == extend(text, [-1]) == (0, 0, 0)


def test_removes_exact_and_fuzzy_duplicates_but_keeps_first_occurrences_and_short_passages(
    spark,
):
    generator = TextGenerator(3)
    min_length_passage, short_passage, long_passage, other_passage = (
        generator.words(count) for count in (50, 49, 150, 60)
    )
    fuzzy_passage = [
        f"x{word}" if pos % 15 == 7 else word for pos, word in enumerate(long_passage)
    ]
    unique = [generator.words(30) for _ in range(12)]
    segments = {
        1: [
            unique[0],
            min_length_passage,
            unique[1],
            short_passage,
            unique[2],
            long_passage,
            other_passage,
        ],
        2: [unique[3], min_length_passage, unique[4]],
        3: [unique[5], short_passage, unique[6]],
        4: [unique[7], fuzzy_passage[:70], fuzzy_passage[73:], unique[8]],
        5: [other_passage, unique[9], [word.upper() for word in min_length_passage]],
        6: [unique[10], long_passage, unique[11], other_passage],
    }
    expected_segments = {
        **segments,
        2: unique[3:5],
        4: unique[7:9],
        5: [unique[9]],
        6: unique[10:],
    }
    actual = deduplicate_records(
        spark, [(n, " ".join(sum(parts, []))) for n, parts in segments.items()]
    )
    expected = {n: sum(parts, []) for n, parts in expected_segments.items()}
    assert {n: text.split() for n, text in actual.items()} == expected


def test_detects_duplicate_when_its_lines_are_split_across_earlier_documents(spark):
    generator = TextGenerator(4)
    lines = [generator.text(20) for _ in range(3)]
    earlier_texts = [f"{a} {b}" for a, b in pairwise(lines)]
    actual = deduplicate_records(
        spark,
        enumerate([*earlier_texts, " ".join(["a", *lines]), " ".join(["b", *lines])]),
    )
    assert list(actual.values()) == [*earlier_texts, " ".join(["a", *lines]), "b "]


def test_detects_duplicate_when_all_seeds_first_occur_in_fragments(spark):
    words = TextGenerator(8).words(60)
    fragments = [" ".join(words[start : start + 45]) for start in range(0, 16, 5)]
    actual = deduplicate_records(
        spark, enumerate([*fragments, *(" ".join([prefix, *words]) for prefix in "ab")])
    )
    assert list(actual.values()) == [*fragments, " ".join(["a", *words]), "b "]


@pytest.mark.parametrize(
    "parts",
    [[(0, 40), (20, 60)], [(0, 45), (5, 50), (10, 55), (15, 60)], [(0, 40), (20, 48)]],
    ids=["lines", "fragments", "all but the end"],
)
def test_detects_near_duplicate_when_earlier_documents_contain_fragments(spark, parts):
    words = TextGenerator(4).words(60)
    # The substituted word is synthetic.
    edited = [*words[:30], "changed", *words[31:]]
    earlier_texts = [
        *(" ".join(words[start:end]) for start, end in parts),
        " ".join(["a", *words]),
    ]
    actual = deduplicate_records(
        spark, enumerate([*earlier_texts, " ".join(["b", *edited])])
    )
    assert list(actual.values()) == [*earlier_texts, "b "]


def test_detects_near_duplicate_when_many_earlier_documents_share_prefix_and_suffix(
    spark,
):
    generator = TextGenerator(9)
    prefix = generator.text(20)
    suffix = generator.text(20)
    middle = generator.words(30)
    templated_texts = [f"{prefix} {generator.text(30)} {suffix}" for _ in range(200)]
    earlier_texts = [
        " ".join(middle),
        *templated_texts,
        " ".join([prefix, *middle, suffix]),
    ]
    # The substituted words are synthetic.
    edited = " ".join(["b", prefix, "changed", *middle[1:-1], "changed", suffix])
    actual = deduplicate_records(spark, enumerate([*earlier_texts, edited]))
    assert list(actual.values()) == [*earlier_texts, "b "]


def test_detects_all_densely_edited_passages_found_by_brute_force(spark):
    generator = TextGenerator(10)
    records = []
    expected = set()
    for case in range(120):
        words, step = generator.words(60), 6 + case % 3
        # The edits are synthetic.
        evenly_edited = [
            f"x{word}" if n % step == step - 1 else word for n, word in enumerate(words)
        ]
        edited = evenly_edited if case < 30 else generator.edited(words, 12)
        records += [(2 * case, " ".join(words)), (2 * case + 1, " ".join(edited))]
        for pos, source_pos in product(range(len(edited) - 4), range(len(words) - 4)):
            if edited[pos : pos + 5] == words[source_pos : source_pos + 5]:
                left_length = extend(edited[:pos][::-1], words[:source_pos][::-1])[0]
                if left_length + extend(edited[pos:], words[source_pos:])[0] >= 50:
                    expected.add((2 * case + 1,))
    assert len(expected) > 60
    assert expected <= set(
        rows(substring_dedup.find_passages(make_corpus(spark, records)), "doc_id")
    )


def test_detects_passage_with_seeds_only_at_start_and_end(spark):
    words = TextGenerator(11).words(51)
    # The edits are synthetic.
    edited = [
        f"x{word}" if n in range(5, 46, 5) else word for n, word in enumerate(words)
    ]
    assert deduplicate_records(spark, enumerate(map(" ".join, [words, edited]))) == {
        0: " ".join(words),
        1: "",
    }


def test_aligns_match_overlapped_by_previous_extension():
    first, second = [*range(60)], [*range(100, 160)]
    insertion = [second[0], *range(200, 260)]
    text, source = (
        memoryview(np.uint32(first + gap + second)) for gap in ([], insertion)
    )
    chain = [Match(0, 60, 0, 60), Match(60, 120, 121, 181)]
    assert align_chain(text, source, chain) == [Match(0, 61, 0, 61), chain[1]]


def test_passage_shared_by_all_documents_links_only_to_first_occurrence(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "CHAINS_PER_PART", 20)
    generator = TextGenerator(5)
    passage = generator.text(70)
    docs_df = make_corpus(
        spark, [(n, f"{generator.text(5)} {passage}") for n in range(300)], partitions=8
    )
    actual = rows(substring_dedup.find_passages(docs_df))
    assert actual == [(n, 0, 5, 75, 5, 75, 0) for n in range(1, 300)]


def test_handles_edge_case_rows_repeated_words_and_very_long_texts(spark):
    long_text = TextGenerator(6).text(200_000)
    records = [
        (20, long_text),
        (21, f"é\n{long_text}\tfin"),
        (22, "la " * 900),
        (23, "oh " + "la " * 2000),
    ]
    actual = deduplicate_records(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *records, (20, long_text), (None, long_text)],
    )
    assert actual == {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **dict(records),
        21: "é\nfin",
        23: "oh ",
    }


def test_remove_passages_preserves_schema_and_drops_fully_duplicated_documents(spark):
    text = TextGenerator(7).text(60)
    records = [(1, text, "a"), (2, text, "b"), (3, f"{text} own", None), (4, "", "d")]
    docs_df = make_corpus(spark, records, "lang string")
    deduplicated_df = substring_dedup.remove_passages(
        docs_df, substring_dedup.find_passages(docs_df)
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "lang") == [
        (1, text, "a"),
        (3, "own", None),
        (4, "", "d"),
    ]


def test_empty_input_returns_no_passages(spark):
    assert deduplicate_records(spark, []) == {}
