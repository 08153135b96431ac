"""Encode whole texts as token IDs using a published ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazardlake.llm.arrays import lengths_to_offsets
from hazardlake.llm.words import PUNCTUATION, Words

# Size limit of each worker's cache of words and token IDs. Uncached words are re-encoded.
REMEMBERED_BYTES = 20 << 20

_WORD_IDS_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_list(pa.uint32())}
)
_LETTERS = string.ascii_letters.encode()
# A pipe may close a special token such as <|endoftext|>, which must not be split.
_TRAILING_PUNCTUATION = PUNCTUATION.replace(b"|", b"")


class _CachingTokenizer:
    """A per-worker tokenizer that caches the token IDs of words until its cache is full.

    The cache outlives the task, so it is an Arrow table: Python objects use three times the memory.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge_letters = self.tokenizer.model.tokenize
        self._remembered = _WORD_IDS_SCHEMA.empty_table()

    def _encode(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self._merge_letters(word)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def of(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each word."""
        cached = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"]))).unique()
        encoded = pa.table(
            [misses, list(map(self._encode, misses.to_pylist()))],
            schema=_WORD_IDS_SCHEMA,
        )
        if (
            encoded.num_rows
            and self._remembered.nbytes + encoded.nbytes <= REMEMBERED_BYTES
        ):
            self._remembered = pa.concat_tables(
                [self._remembered, encoded]
            ).combine_chunks()
        lookup = pa.concat_tables([cached, encoded])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


_load = lru_cache(maxsize=1)(_CachingTokenizer)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts with the vocabulary file at ``path``, which every worker must be able to read.

    Set ``by_word`` for a tokenizer that lowercases, drops whitespace, and never merges across
    whitespace or between letters and trailing punctuation. Each distinct word is then encoded once,
    which gives the same IDs many times faster.
    """

    path: str
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset. No special tokens are added."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = _load(self.path).tokenizer
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts).cut_between(_LETTERS, _TRAILING_PUNCTUATION)
        distinct, word_indices = words.distinct()
        normalized = pc.if_else(
            pc.utf8_is_alpha(distinct), pc.ascii_lower(distinct), distinct
        )
        ids = _load(self.path).of(normalized).take(word_indices)
        # Arrow would otherwise retain the memory freed by the lookup, which exceeds the cache size.
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]
