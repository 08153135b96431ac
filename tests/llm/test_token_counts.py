"""Tests for the token length histogram and derived statistics against per-document lengths."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from hazardlake.llm import token_counts
from hazardlake.llm.encoding import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus,
    reference_token_ids,
    vocabulary_path,
    word_encoder,
)
from tests.support import rows


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_histogram_counts_every_row_without_truncation(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, "same row", "same row", TextGenerator(1).text(30_000)]
    docs_df = make_corpus(spark, zip([None, *[7] * len(texts)], texts))
    histogram_df = token_counts.compute_length_histogram(
        docs_df, Encoder(vocabulary_path(f"{name}.json"), by_word)
    )
    assert dict(rows(histogram_df)) == Counter(
        map(len, reference_token_ids(texts, f"{name}.json"))
    )


def test_computes_truncation_totals_and_quantiles_from_suffix_sums(spark):
    lengths = [2, 2, 2, 5, 9, 9, 4095, 4096, 4096, 20_000]
    histogram_df = spark.createDataFrame(
        Counter(lengths).items(), "length bigint, documents bigint"
    )
    suffix_sums_df = token_counts.with_suffix_sums(histogram_df)
    limits = [*range(11), 4094, 4095, 4096, 4097, 19_999, 20_000, 10**10]
    assert rows(token_counts.compute_truncation_totals(suffix_sums_df, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(lengths),
        )
        for limit in limits
    ]
    quantiles = [Fraction(n, 20) for n in range(21)]
    assert rows(
        token_counts.compute_length_quantiles(
            suffix_sums_df, list(map(float, quantiles))
        )
    ) == [
        (float(q), lengths[max(math.ceil(q * len(lengths)), 1) - 1]) for q in quantiles
    ]


def test_empty_input_returns_empty_length_report(spark):
    histogram_df = token_counts.compute_length_histogram(
        make_corpus(spark, []), word_encoder()
    )
    suffix_sums_df = token_counts.with_suffix_sums(histogram_df)
    assert token_counts.build_length_report(suffix_sums_df, [0.5], [8]).isEmpty()
