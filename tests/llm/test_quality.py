"""Tests for the quality classifier: weight updates, scoring and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hazardlake.llm import jobs, quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, values


def make_labels(spark, records):
    return with_conflicting_columns(
        spark.createDataFrame(list(records), "doc_id bigint, quality int")
    )


def test_ftrl_matches_reference_per_coordinate_updates():
    optimizer = quality.FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=2)
    rng = np.random.default_rng(1)
    examples = [(rng.permutation(9)[:4], rng.random(4), n % 2) for n in range(30)]
    z, n = [0.0] * 9, [0.0] * 9

    def weight(i):
        denominator = (1.0 + math.sqrt(n[i])) / 0.5 + 0.1
        return (
            0.0
            if abs(z[i]) <= 0.3
            else -(z[i] - math.copysign(0.3, z[i])) / denominator
        )

    for indices, feature_values, label in examples * 2:
        error = (
            1
            / (
                1
                + math.exp(-sum(weight(i) * x for i, x in zip(indices, feature_values)))
            )
            - label
        )
        for i, x in zip(indices, feature_values):
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = z[i] + error * x - sigma * weight(i), n[i] + (error * x) ** 2
    assert optimizer.weights(examples, 9) == pytest.approx(
        [weight(i) for i in range(9)]
    )


def test_score_is_sigmoid_of_weight_feature_dot_product(spark):
    hasher = quality.NgramFeatureHasher(bits=10, longest=3)
    weights = np.random.default_rng(2).standard_normal(hasher.bias + 1)
    texts = [*EDGE_CASE_TEXTS, "so so", "so so", TextGenerator(2).text(50_000)]
    records = list(zip([None, *[1] * len(texts)], texts))
    expected = []
    for doc_id, text in records:
        ((indices, feature_values),) = hasher.vectors(pa.array([text or ""]))
        expected.append(
            (doc_id or 0, 1 / (1 + math.exp(-weights[indices] @ feature_values)))
        )
    scores_df = (
        quality.QualityModel(hasher, weights)
        .score(make_corpus(spark, records))
        .fillna(0)
    )
    assert np.allclose(rows(scores_df), sorted(expected), atol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_recall_meets_threshold_for_each_class(spark, samples, scale):
    labels_df = jobs.read_table(spark, str(samples / scale), "labels")
    held_out_df = jobs.quality_scores(spark, str(samples / scale)).filter("held_out")
    scored_df = held_out_df.join(labels_df, "doc_id")
    predictions = rows(scored_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            >= 0.9
        )


def test_learns_label_from_sparse_keyword_signal(spark):
    generator = TextGenerator(4)
    words = generator.words(300)
    texts = [
        generator.choices(words, k=150) + ["spam"] * 3 * (n % 4 == 0)
        for n in range(400)
    ]
    docs_df = make_corpus(
        spark, enumerate(" ".join(generator.sample(text, len(text))) for text in texts)
    )
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    held_out_df = jobs.classify_quality(docs_df, make_labels(spark, labels)).filter(
        "held_out"
    )
    assert (
        np.mean([row in labels for row in rows(held_out_df, "doc_id", "predicted")])
        >= 0.95
    )


def test_training_ignores_held_out_null_and_conflicting_labels(spark):
    generator = TextGenerator(3)
    texts = [
        generator.text(30).upper() if n % 2 else generator.text(30) for n in range(40)
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    train_labels = [
        (n, 1 - n % 2) for n in range(30) if zlib.crc32(str(n).encode()) % 3 != 1
    ]
    flipped_labels = [(n, n % 2) for n in range(30) if n not in dict(train_labels)]
    noisy_labels = [
        *flipped_labels,
        *train_labels,
        (31, None),
        (None, 1),
        (99, 0),
        (35, 0),
        (35, 1),
        (36, 0),
        (36, 1),
    ]
    baseline_rows, noisy_rows = (
        rows(jobs.classify_quality(docs_df, make_labels(spark, labels)))
        for labels in (train_labels, train_labels + noisy_labels)
    )
    assert_same_rows(baseline_rows, noisy_rows)
    assert [row[3] for row in baseline_rows] == [1, 0] * 20


def test_scores_default_to_half_without_training_data(spark):
    model = quality.fit(make_corpus(spark, []), make_labels(spark, []))
    assert set(
        values(model.score(make_corpus(spark, enumerate(EDGE_CASE_TEXTS))), "score")
    ) == {0.5}
    assert model.score(make_corpus(spark, [])).isEmpty()
