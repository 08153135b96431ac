"""Helpers for small test corpora. All words, documents, questions and chat turns are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hazardlake.llm.encoding import Encoder

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bands block bucket chain class class_id count digest draw end hash held_out ids label length
    named_id original position queue rank row score shard size spans start vector _part""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é ́a 日本語のテキスト 😀😀",
    "no break em\x1cfs\x85nel\x00nul it's 'll 12,345.6",
    "a<|endoftext|>b <|startoftext|>",
    "z" * 5_000,
]


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_encoder() -> Encoder:
    return Encoder(vocabulary_path(), by_word=True)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    return [
        _tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


class TextGenerator(random.Random):
    """Generate random words from a vocabulary large enough to avoid accidental phrase overlap."""

    def words(self, count: int, syllables: Sequence[str] = ()) -> list[str]:
        syllables = syllables or [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
        return ["".join(self.choices(syllables, k=3)) for _ in range(count)]

    def text(self, count: int, syllables: Sequence[str] = ()) -> str:
        return " ".join(self.words(count, syllables))

    def edited(self, words: Sequence[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randrange(2)] = self.words(self.randrange(2))
        return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_corpus(
    spark, records: Iterable[tuple], extra_schema: str = "", partitions: int = 3
) -> DataFrame:
    """Build a corpus with ``doc_id``, ``text``, ``extra_schema`` and columns to test name collisions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(
        spark.createDataFrame(list(records), schema).coalesce(partitions)
    )
