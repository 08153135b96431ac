"""Tests comparing Order MinHash clusters with brute-force pairwise alignment."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazardlake.llm import buckets, near_duplicates
from hazardlake.llm.alignment import has_common_subsequence
from hazardlake.llm.order_minhash import OrderMinHash
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_corpus
from tests.support import rows, values


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row[:]
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1 if left_item == right_item else max(row[j : j + 2])
            )
    return row[-1]


def brute_force_clusters(texts):
    shingles = [
        list(zip(*(text.lower().split()[n:] for n in range(5)))) for text in texts
    ]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if class_ids[i] != class_ids[j] and 2 * len(set(left) & set(right)) > len(left):
            if 9 * lcs_length(left, right) >= 4 * (len(left) + len(right)):
                min_id, max_id = sorted([class_ids[i], class_ids[j]])
                class_ids = [
                    min_id if class_id == max_id else class_id for class_id in class_ids
                ]
    return list(enumerate(class_ids))


def signature_similarity(left, right):
    minhash = OrderMinHash(bands=600)
    left_sig, right_sig = minhash.sketches(
        minhash.shingles(pa.array([" ".join(left), " ".join(right)]))
    )
    return (left_sig == right_sig).mean()


@pytest.mark.parametrize("seed", range(12))
def test_banded_alignment_is_exact(seed):
    rng = np.random.default_rng(seed)
    left = rng.integers(3 + 20 * (seed % 3), size=rng.integers(150))
    right = np.roll(left, 7 * seed)[rng.random(len(left)) < 0.9] + (seed == 0)
    length = lcs_length(left.tolist(), right.tolist())
    assert has_common_subsequence(left, right, length) and not has_common_subsequence(
        left, right, length + 1
    )


def test_signatures_reflect_similarity_order_and_repetition():
    words = TextGenerator(1).words(1_004)
    assert signature_similarity(words, words[:804]) == pytest.approx(0.8**3, abs=0.07)
    assert signature_similarity(words, words[502:] + words[:502]) == pytest.approx(
        0.25, abs=0.07
    )
    assert signature_similarity(words[:50] * 2, words[:50] * 8) < 0.05


def test_classes_match_brute_force_connected_components(spark):
    generator, texts = TextGenerator(2), []
    for _ in range(6):
        variants = [generator.words(generator.randrange(40, 110))]
        for _ in range(11):
            variants.append(
                generator.edited(generator.choice(variants), generator.randrange(4))
            )
        texts += map(" ".join, variants)
    words = generator.words(104)
    texts += [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    generator.shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 8 < len({class_id for _, class_id in expected}) < 60
    assert (
        rows(
            near_duplicates.find_duplicate_classes(make_corpus(spark, enumerate(texts)))
        )
        == expected
    )


def test_variants_near_threshold_are_clustered_exactly_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 6)
    generator = TextGenerator(5)
    base_words = generator.words(70)
    prefix = generator.text(50)
    texts = [
        " ".join(generator.edited(base_words, generator.randrange(1, 4)))
        for _ in range(80)
    ]
    texts += [
        f"{prefix} {generator.text(generator.randrange(3, 12))}" for _ in range(40)
    ]
    expected = brute_force_clusters(texts)
    assert 10 < len({class_id for _, class_id in expected}) < 90
    assert (
        rows(
            near_duplicates.find_duplicate_classes(make_corpus(spark, enumerate(texts)))
        )
        == expected
    )


def test_large_clusters_and_shared_boilerplate_generate_few_candidate_pairs(
    spark, monkeypatch
):
    generator, candidate_dfs = TextGenerator(3), []
    base_words = generator.words(200)
    boilerplate = generator.text(80)
    variants = [" ".join(generator.edited(base_words, 1)) for _ in range(300)]
    boilerplate_texts = [f"{boilerplate} {generator.text(30)}" for _ in range(150)]
    texts = [
        *[generator.text(50)] * 300,
        *variants,
        *boilerplate_texts,
        *(f"{text} twin" for text in boilerplate_texts),
    ]
    original_pairs = buckets.pairs

    def record_pairs(*args):
        candidate_dfs.append(original_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(buckets, "pairs", record_pairs)
    actual = rows(
        near_duplicates.find_duplicate_classes(make_corpus(spark, enumerate(texts)))
    )
    assert [class_id for _, class_id in actual] == [0] * 300 + [300] * 300 + [
        *range(600, 750)
    ] * 2
    assert sum(df.count() for df in candidate_dfs) < 3 * len(texts)


def test_deduplicates_edge_cases_short_texts_and_long_texts(spark):
    generator = TextGenerator(4)
    long_doc = generator.words(200_000)
    texts = [
        long_doc,
        generator.edited(long_doc, 500),
        long_doc[:100_000] + generator.words(100_000),
    ]
    records = [
        *enumerate(map(" ".join, texts), 20),
        (30, "a b"),
        (31, "A  b"),
        (32, "b a"),
    ]
    docs_df = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), *records, (30, "a b"), (None, "a b")]
    ).checkpoint()
    classes_df = near_duplicates.find_duplicate_classes(docs_df)
    assert rows(classes_df.filter("doc_id != class_id")) == [
        (1, 0),
        (2, 0),
        (21, 20),
        (31, 30),
    ]
    deduplicated_df = near_duplicates.deduplicate_by_class(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        20,
        22,
        30,
        32,
    ]


def test_empty_corpus_returns_no_classes(spark):
    assert near_duplicates.find_duplicate_classes(make_corpus(spark, [])).isEmpty()
