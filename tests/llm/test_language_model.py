"""Tests comparing the distributed Kneser-Ney model with an in-memory reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hazardlake.llm import blocks, jobs, language_model
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_corpus
from tests.support import assert_same_rows, rows


def tokenize(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for size in range(order, 0, -1):
            self.discounts[size] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1.0, 1.5]
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return [0, *(d if d > 0 else k / 2 for k, d in enumerate(discounts, 1))]

    def grams(self, text):
        tokens = ["start"] * (self.order - 1) + tokenize(text)
        return zip(*(tokens[n:] for n in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def row(self, doc_id, text):
        counts = [self.words[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((c + 1) / (self.words.total() + len(self.words) + 1))
            for c in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return doc_id, len(counts), sum(map(bool, counts)), unigram_score, score


def generate_skewed_texts(seed, count):
    generator = TextGenerator(seed)
    words = TextGenerator(0).words(150)
    weights = [1 / rank**1.5 for rank in range(1, len(words) + 1)]
    return [
        " ".join(generator.choices(words, weights, k=generator.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_texts = [
        *generate_skewed_texts(1, 120),
        *EDGE_CASE_TEXTS,
        "Twice THE row",
        "Twice THE row",
    ]
    eval_texts = [*generate_skewed_texts(2, 20), *train_texts[-15:], "new words"]
    eval_records = [*enumerate(eval_texts), (None, "x"), (0, "")]
    model = language_model.fit(
        make_corpus(spark, enumerate(train_texts)), order, tokens_per_shard=200
    )
    reference = ReferenceModel(train_texts, order)
    actual = rows(model.score(make_corpus(spark, eval_records)).drop("perplexity"))
    assert_same_rows(actual, [reference.row(*record) for record in eval_records])
    assert order == 1 or any(
        d != list(language_model.FALLBACK_DISCOUNTS) for d in model.discounts
    )


def test_scores_match_reference_model_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    records = list(enumerate(generate_skewed_texts(4, 100)))
    model = language_model.fit(make_corpus(spark, records), tokens_per_shard=100)
    reference = ReferenceModel([text for _, text in records], 3)
    actual = rows(model.score(make_corpus(spark, records)).drop("perplexity"))
    assert_same_rows(actual, [reference.row(*record) for record in records])


def test_reloaded_model_probabilities_sum_to_one_for_any_context(spark, tmp_path):
    texts = generate_skewed_texts(3, 60)
    fitted = language_model.fit(
        make_corpus(spark, enumerate(texts)), folder=str(tmp_path)
    )
    model = language_model.KneserNeyModel.load(str(tmp_path))
    assert model == fitted
    next_words = [*{word for text in texts for word in text.split()}, "unseen", ""]
    for context in (
        [],
        texts[0].split()[:2],
        ["unseen", next_words[0]],
        ["unseen"] * 2,
    ):
        lines = pa.array([" ".join([*context, word]) for word in next_words])
        hashes, offsets = language_model._hash_tokens(lines)
        probs = model._probabilities(
            language_model._numbered(model.vocabulary, hashes)[0], offsets
        )
        assert probs[offsets[:-1] + len(context)].sum() == pytest.approx(1)


def test_long_text_is_not_truncated_and_word_order_affects_score(spark):
    long_text = "one two three four " * 400_000
    eval_records = list(
        enumerate(["one two three four " * 5, "four three two one " * 5])
    )
    model = language_model.fit(make_corpus(spark, [(1, long_text)]))
    reference = ReferenceModel([long_text], 3)
    scores_df = model.score(make_corpus(spark, eval_records)).drop("perplexity")
    assert_same_rows(
        rows(scores_df), [reference.row(*record) for record in eval_records]
    )
    (ordered_unigram, ordered_score), (reversed_unigram, reversed_score) = (
        row[3:5] for row in rows(scores_df)
    )
    assert model.train_tokens == 1_600_001
    assert (
        np.isclose(ordered_unigram, reversed_unigram)
        and ordered_score > reversed_score + 1
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, samples):
    scored_rows = jobs.language_model_scores(spark, str(samples / "sf0.001")).collect()
    train_rows = [row for row in scored_rows if not row.held_out]
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in scored_rows)


def test_model_fit_on_empty_corpus_has_perplexity_one(spark):
    model = language_model.fit(make_corpus(spark, []))
    assert rows(model.score(make_corpus(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(make_corpus(spark, [])).isEmpty()
