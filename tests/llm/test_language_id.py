"""Tests for hyperdimensional language profiles and prediction accuracy on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from hazardlake.llm import jobs, language_id
from tests.llm.support import TextGenerator, make_corpus
from tests.support import rows

SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["sch", "ung", "ei"],
    "cc": ["да", "ни", "то"],
}


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = language_id.NgramVectorSpace(dimensions=128)
    normalized_by_text = {
        "Abab, 12 ÄB abab!": " abab äb abab ",
        "?": "",
        "x": " x ",
        "日本語": " 日本語 ",
    }

    def encode_trigram(trigram):
        vectors = space.letter_vectors(np.array([ord(letter) for letter in trigram]))
        return np.roll(vectors[0], 2) * np.roll(vectors[1], 1) * vectors[2]

    for profile, letters in zip(
        space.profiles(pa.array(normalized_by_text)), normalized_by_text.values()
    ):
        counts = Counter(zip(letters, letters[1:], letters[2:]))
        assert (
            profile
            == sum(math.ceil(n**0.5) * encode_trigram(g) for g, n in counts.items())
        ).all()


def test_predicts_language_of_held_out_documents(spark, samples):
    docs_df = jobs.read_table(spark, str(samples / "sf0.01"), "documents")
    predictions_df = jobs.predicted_languages(spark, str(samples / "sf0.01")).filter(
        "held_out"
    )
    results = rows(predictions_df.join(docs_df, "doc_id"), "lang", "lang_pred", "score")
    assert np.mean([label == prediction for label, prediction, _ in results]) > 0.98
    assert all(0 < score <= 1 for *_, score in results)


def test_handles_edge_cases_ties_and_long_mixed_language_text(spark):
    generator = TextGenerator(1)
    train_records = [
        (None, generator.text(200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    train_records += [
        (1, train_records[2][1], "dd"),
        (2, "qqq", None),
        (3, None, "ee"),
        (4, "123", "ff"),
    ]
    model = language_id.fit(make_corpus(spark, train_records, "lang string"))
    assert model.languages == ["aa", "bb", "cc", "dd"]
    long_text = generator.text(2_000, SYLLABLES["aa"]) + generator.text(
        300_000, SYLLABLES["bb"]
    )
    records = [
        (1, None),
        (2, ""),
        (3, "12 😀 …"),
        (4, long_text),
        *[(5, "ДАНИТО")] * 2,
        (None, "kalomi"),
    ]
    actual = rows(model.predict(make_corpus(spark, records)))
    assert [row[1] for row in actual] == ["und", "und", "und", "bb", "cc", "cc", "aa"]
    assert [row[2] for row in actual[:3]] == [0.0] * 3


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    model = language_id.fit(make_corpus(spark, [], "lang string"))
    assert rows(model.predict(make_corpus(spark, [(1, "words")]))) == [(1, "und", 0.0)]
    assert model.predict(make_corpus(spark, [])).isEmpty()
