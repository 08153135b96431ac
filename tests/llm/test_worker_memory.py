"""Tests for Python worker batch sizes and cache memory usage. All texts are synthetic."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lpad

from hazardlake.llm import encoding
from hazardlake.llm.frames import CHUNK_BYTES, map_partitions, iter_text_chunks
from tests.llm.support import TextGenerator, reference_token_ids, word_encoder
from tests.support import values

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def rows_per_batch(spark, num_rows, text_bytes):
    text_col = lpad(col("id").cast("string"), text_bytes, "x").alias("text")
    texts_df = spark.range(num_rows, numPartitions=1).select(text_col)
    batch_sizes_df = map_partitions(
        texts_df, lambda batches: [[list(map(len, batches))]], "rows bigint"
    )
    return values(batch_sizes_df, "rows")


def test_worker_batches_of_long_texts_are_bounded_by_chunk_size(lake):
    batch_sizes = rows_per_batch(lake.spark, 2_000, 10_000)
    assert sum(batch_sizes) == 2_000
    assert max(batch_sizes) <= CHUNK_BYTES // 10_000 + 1


def test_respects_batch_size_set_in_session_config(lake):
    lake.spark.conf.set(BATCH_BYTES_CONF_KEY, "32m")
    assert rows_per_batch(lake.spark, 2_000, 10_000) == [2_000]
    assert lake.spark.conf.get(BATCH_BYTES_CONF_KEY) == "32m"


def test_chunks_are_independent_of_batch_boundaries():
    generator = TextGenerator(1)
    table = pa.table(
        {"doc_id": range(300), "text": [generator.text(n % 40) for n in range(300)]}
    )
    expected = list(iter_text_chunks(table.to_batches(), 5_000))
    assert len(expected) > 5 and pa.Table.from_batches(expected) == table
    for batch_size in (1, 7, 100):
        assert list(iter_text_chunks(table.to_batches(batch_size), 5_000)) == expected


def test_chunk_size_is_bounded_for_short_texts_with_wide_columns():
    batch = pa.record_batch({"text": ["short"], "picture": [bytes(1 << 20)]})
    assert [chunk.num_rows for chunk in iter_text_chunks([batch] * 40)] == [16, 16, 8]


def test_cache_memory_per_word_is_bounded():
    encoding._load.cache_clear()
    encoder = word_encoder()
    words = set(TextGenerator(2).words(20_000))
    texts = pa.array([" ".join(words)])
    encoder.encode(pa.array(["loaded"]))
    gc.collect()
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 50 * len(words)


def test_encodes_long_words_without_exceeding_cache_limit(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 50_000)
    encoding._load.cache_clear()
    encoder = word_encoder()
    generator = TextGenerator(3)
    texts = [
        f"{generator.text(20)} {'/'.join(generator.words(200))}" for _ in range(30)
    ]
    for text in texts * 2:
        ids, offsets = encoder.encode(pa.array([texts[0], text]))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids([texts[0], text])
    assert 25_000 < encoding._load(encoder.path)._remembered.nbytes <= 50_000
