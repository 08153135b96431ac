"""Tests for detecting verbatim and re-parameterised benchmark items, using synthetic questions."""

import pyarrow as pa
import pytest

from hazardlake.llm import decontamination, jobs
from hazardlake.llm.templates import tokenize_literal_and_template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_corpus,
    with_conflicting_columns,
)
from tests.support import rows, read_sample_rows, values

QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} more than {5} does, so how far is that?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", 3, 5, "miles", "Ada")


def make_benchmark(spark, *records):
    return with_conflicting_columns(
        spark.createDataFrame(list(records), "item_id long, text string")
    )


def test_numbers_names_and_units_of_any_length_become_one_placeholder_each():
    texts = [
        "Mary Ann paid 1,200.50 dollars — twice",
        "Émile paid twenty-five euros, twice",
    ]
    _, template = tokenize_literal_and_template(pa.array(texts))
    assert template.offsets.tolist() == [0, 5, 10]
    assert template.symbols[:5].tolist() == template.symbols[5:].tolist()
    assert len(set(template.symbols.tolist())) == 5
    assert (template.values[:5] != template.values[5:]).tolist() == template.is_slot[
        :5
    ].tolist()


def test_flags_only_literal_matches_and_consistent_substitutions(spark):
    generator = TextGenerator(1)
    variants = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", "\n ").replace(",", " …"),
        3: QUESTION_TEMPLATE.format(
            "Mary Ann", "Zoë", "1,200", "twelve", "km", "Mary Ann"
        ),
        4: QUESTION_TEMPLATE.format("Cy", "Dee", 4, 6, "km", "Eve"),
        5: QUESTION_TEMPLATE.format("Cy", "Dee", "many", "few", "steps", "Cy"),
        6: " ".join(ORIGINAL_QUESTION.split()[:10]),
    }
    docs_df = make_corpus(
        spark,
        [
            (n, f"{generator.text(40)} {t} {generator.text(9)}")
            for n, t in variants.items()
        ],
    )
    matches_df = decontamination.find_matches(
        docs_df, make_benchmark(spark, (70, ORIGINAL_QUESTION))
    )
    assert rows(decontamination.flag_contaminated(docs_df, matches_df)) == [
        (1, True, 20, 70, True),
        (2, True, 20, 70, True),
        (3, True, 20, 70, False),
        *((n, False, 0, None, None) for n in (4, 5, 6)),
    ]
    assert set(values(matches_df, "position")) == {40}
    clean_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        4,
        5,
        6,
    ]


def test_handles_edge_cases_short_items_and_match_at_end_of_long_text(spark):
    short_item = "which river floods every spring"
    edge_cases = [(1, None), (2, ""), (3, "x"), (None, short_item)]
    benchmark_df = make_benchmark(
        spark, *edge_cases, (6, ORIGINAL_QUESTION), (5, ORIGINAL_QUESTION)
    )
    long_text = f"{TextGenerator(2).text(400_000)} {ORIGINAL_QUESTION}"
    records = [
        (20, long_text),
        (21, f"so {short_item}?"),
        (21, f"so {short_item}?"),
        (None, ORIGINAL_QUESTION),
    ]
    docs_df = make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), *records])
    actual = rows(
        decontamination.flag_contaminated(
            docs_df, decontamination.find_matches(docs_df, benchmark_df)
        )
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    assert [row for row in actual if row[1]] == [
        (20, True, 20, 5, True),
        (21, True, 5, None, True),
    ]


def test_flags_only_sample_documents_containing_benchmark_text(spark, samples):
    sample_dir = samples / "sf0.01"
    items = [item["text"] for item in read_sample_rows(sample_dir, "benchmark")]
    docs = read_sample_rows(sample_dir, "documents")
    full_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    partial_match_ids = {
        doc["doc_id"] for doc in docs if any(half in doc["text"] for half in halves)
    }
    flagged_df = jobs.benchmark_contamination(spark, str(sample_dir)).filter(
        "contaminated"
    )
    assert (
        full_match_ids
        and full_match_ids <= set(values(flagged_df, "doc_id")) <= partial_match_ids
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, ORIGINAL_QUESTION)]), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, docs, items):
    assert decontamination.find_matches(
        make_corpus(spark, docs), make_benchmark(spark, *items)
    ).isEmpty()
