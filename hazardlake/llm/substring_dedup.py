"""Remove passages that duplicate an earlier document, exactly or with small edits.

1. Shared word k-mers anchor a document to the first document that contains them (``seeds``).
2. The anchors between two documents are chained, with gap costs, using a Fenwick tree.
3. Only the words around candidate chains are fetched and aligned.
4. If a long seed yields only a short fragment, a later document with that seed may match more. The
   affected documents are searched again with every k-mer of the minimum passage length as a seed,
   so no exact duplicate passage remains intact in both documents.
5. If repeated seeds span the minimum passage length and some words are not yet removed, the other
   documents with those seeds are aligned too (``later_holders``), so fragments do not mask
   near-duplicate passages either.

Words are split on whitespace and compared case-insensitively. "Earlier" means a smaller ``doc_id``,
so the first occurrence of a passage is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hazardlake.llm import later_holders
from hazardlake.llm.alignment import EDIT_COST
from hazardlake.llm.arrays import run_bounds
from hazardlake.llm.chaining import Match, align_chain, build_chains, gap_cost_for
from hazardlake.llm.frames import (
    Batches,
    Output,
    list_column,
    map_groups,
    map_partitions,
    map_texts,
    deduplicate_by_key,
    settled,
    estimate_shard_count,
    select_texts,
    filter_by_ids,
)
from hazardlake.llm.seeds import SeedShape, find_anchors_by_partition, merge_anchors
from hazardlake.llm.words import Words, hash_lowercase_words
from hazardlake.operators.skew import SALT_COLUMN, fits_broadcast, salt_hot_keys

# Short seeds are all k-mers long enough to outweigh one edit, so every alignment starts and ends
# with one. Long seeds, derived from the minimum passage length, find passages whose short seeds all
# occur in unrelated earlier documents.
SHORT_SEEDS = SeedShape(size=EDIT_COST + 1, window=1)
# Text size per shard, assuming one seed per word. A task holds one shard of seeds at a time.
TEXT_BYTES_PER_SHARD = 4 << 20
# Heavily duplicated documents are salted so that each task gets about this many of their chains.
CHAINS_PER_PART = 10_000
# Aligning this many windows against earlier documents takes a few seconds.
WINDOWS_PER_TASK = 2_000
# The windows of this many document shards take tens of megabytes.
SHARDS_PER_BUCKET = 4
# Exact matches are numerous and narrow, so they are stored and shuffled in arrays of this many.
MATCHES_PER_LIST = 256

_CHAIN_SCHEMA = """doc_id bigint, source_id bigint, start bigint, end bigint, source_start bigint,
    source_end bigint, matches binary, spans array<bigint>"""
PASSAGE_SCHEMA = """doc_id bigint, source_id bigint, start bigint, end bigint, source_start bigint,
    source_end bigint, edits bigint"""


def _find_exact_matches(anchors: pa.Table) -> tuple[np.ndarray, ...]:
    """Merge contiguous anchors on each diagonal; return document, source, start, end and shift."""
    names = ("doc_id", "position", "size", "source_id", "source_position")
    columns = np.stack([anchors[name].to_numpy() for name in names])
    doc, start, size, source, source_start = merge_anchors(columns)
    return doc, source, start, start + size, source_start - start


def _build_candidate_chains(
    exact_matches: Sequence[np.ndarray], min_words: int
) -> list[tuple]:
    """Return the padded extent and matches of each chain spanning at least 40% of ``min_words``."""
    doc, source, start, end, shift = exact_matches
    min_span, margin = 0.4 * min_words, 2 * min_words
    bounds = run_bounds(doc, source)
    gap_cost = gap_cost_for(SHORT_SEEDS.size, min_words)
    spans = np.maximum.reduceat(end, bounds[:-1]) - np.minimum.reduceat(
        start, bounds[:-1]
    )
    match_table = np.column_stack([start, end, start + shift, end + shift, 0 * shift])
    rows = []
    for pair in np.flatnonzero((spans >= min_span) & (doc != source)[bounds[:-1]]):
        pair_slice = slice(bounds[pair], bounds[pair + 1])
        for chain in build_chains(
            map(Match._make, match_table[pair_slice].tolist()), gap_cost
        ):
            first, last = chain[0], chain[-1]
            if last.end - first.start >= min_span:
                low = max(first.start - margin, 0)
                source_low = max(first.source_start - margin, 0)
                extent = low, last.end + margin, source_low, last.source_end + margin
                origins = np.int32([low, low, source_low, source_low, 0])
                matches = np.array(chain, np.int32) - origins
                rows.append(
                    (
                        doc[pair_slice.start],
                        source[pair_slice.start],
                        *extent,
                        matches.tobytes(),
                    )
                )
    return rows


def _estimate_shard_count(texts: DataFrame, shapes: Sequence[SeedShape]) -> int:
    density = sum(2 / (shape.window + 1) for shape in shapes)
    return estimate_shard_count(texts, int(TEXT_BYTES_PER_SHARD / density))


def _with_document_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))


def _find_chains(
    texts: DataFrame, shapes: Sequence[SeedShape], num_shards: int, min_words: int
) -> DataFrame:
    """Return candidate chains; rows with null ``matches`` list all exact matches in ``spans``."""
    anchors = _with_document_shard(
        find_anchors_by_partition(texts, shapes, num_shards), num_shards
    )

    def chain_anchors(_: int, batches: Batches) -> Output:
        matches = doc, source, start, end, shift = _find_exact_matches(
            pa.Table.from_batches(batches)
        )
        yield list(
            zip(*((*row, None) for row in _build_candidate_chains(matches, min_words)))
        )
        spans = np.column_stack([doc, source, start, end, start + shift])
        list_starts = np.arange(0, len(spans), MATCHES_PER_LIST)
        span_lists = list_column(
            np.append(list_starts * spans.shape[1], spans.size), spans.ravel()
        )
        # Key each list by its first document; its other documents belong to the same shard.
        yield doc[list_starts], *[[None] * len(list_starts)] * 6, span_lists

    chains = map_groups(anchors, "shard", chain_anchors, _CHAIN_SCHEMA)
    return settled(chains.withColumn("chain", monotonically_increasing_id()))


def _fetch_word_hashes(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``chain``, ``source`` and the 32-bit word ``hashes`` for each requested range."""
    texts = filter_by_ids(texts, requests)
    requests, texts = salt_hot_keys(
        requests, texts, ["doc_id"], ["chain"], CHAINS_PER_PART
    )
    ranges = collect_list(struct("chain", "source", "start", "end")).alias("wanted")
    joined = texts.join(
        requests.groupBy("doc_id", SALT_COLUMN).agg(ranges), ["doc_id", SALT_COLUMN]
    )

    def slice_hashes(chunk: pa.RecordBatch) -> Sequence:
        hashes, offsets = hash_lowercase_words(chunk["text"])
        hashes, row = (
            hashes.astype(np.uint32),
            chunk["wanted"].value_parent_indices().to_numpy(),
        )
        chain, source, *bounds = chunk["wanted"].flatten().flatten()
        bounds = (
            np.minimum(offsets[row] + bound.to_numpy(), offsets[row + 1])
            for bound in bounds
        )
        return (
            chain,
            source,
            [hashes[start:end].tobytes() for start, end in zip(*bounds)],
        )

    return map_texts(
        joined, slice_hashes, "chain bigint, source boolean, hashes binary"
    )


def _fetch_chain_context(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the 32-bit hashes of the ``words`` and ``source_words`` of each ``chain``."""
    requests = chains.select(
        "doc_id", "chain", lit(False).alias("source"), "start", "end"
    ).union(
        chains.select("source_id", "chain", lit(True), "source_start", "source_end")
    )
    sides = {"words": ~col("source"), "source_words": col("source")}
    return (
        _fetch_word_hashes(texts, requests)
        .groupBy("chain")
        .agg(
            *(
                F.max(when(side, col("hashes"))).alias(name)
                for name, side in sides.items()
            )
        )
    )


def _align_chains(texts: DataFrame, chains: DataFrame, min_words: int) -> DataFrame:
    """Align the text around each chain and return alignments of at least ``min_words`` words."""
    candidates = settled(chains.filter(col("matches").isNotNull()).drop("spans"))

    def align_row(row: dict) -> list[tuple]:
        text, source = (
            memoryview(row[name]).cast("I") for name in ("words", "source_words")
        )
        matches = (
            np.frombuffer(row["matches"], np.int32)
            .reshape(-1, len(Match._fields))
            .tolist()
        )
        origins = (
            row["start"],
            row["start"],
            row["source_start"],
            row["source_start"],
            0,
        )
        return [
            (row["doc_id"], row["source_id"], *map(sum, zip(alignment, origins)))
            for alignment in align_chain(text, source, map(Match._make, matches))
            if alignment.end - alignment.start >= min_words
        ]

    def align_partition(batches: Batches) -> Output:
        for batch in batches:
            yield list(
                zip(
                    *(
                        passage
                        for row in batch.to_pylist()
                        for passage in align_row(row)
                    )
                )
            )

    pairs = candidates.join(_fetch_chain_context(texts, candidates), "chain")
    return settled(map_partitions(pairs, align_partition, PASSAGE_SCHEMA))


def _find_passages_from_other_sources(
    texts: DataFrame,
    chains: DataFrame,
    passages: DataFrame,
    num_shards: int,
    min_words: int,
) -> DataFrame:
    """Find duplicates not fully covered by ``passages``, using any earlier source of their seeds."""
    matches = chains.filter(col("matches").isNull())
    matches = matches.select("doc_id", "spans", lit(False).alias("cut"))
    removed_spans = passages.select(
        "doc_id", array(*later_holders.SPAN_FIELDS), lit(True)
    )
    spans = _with_document_shard(matches.union(removed_spans), num_shards)
    num_buckets = num_shards // SHARDS_PER_BUCKET + 1

    def build_bundles(_: int, batches: Batches) -> Output:
        for window_batch in later_holders.windows(
            pa.Table.from_batches(batches), SHORT_SEEDS, min_words
        ):
            yield from later_holders.bundle_windows(window_batch, num_buckets)

    def filter_windows(_: int, batches: Batches) -> Output:
        return later_holders.filter_by_open_keys(batches)

    def align_windows(_: int, batches: Batches) -> Output:
        key_windows = pa.Table.from_batches(batches)
        yield list(
            zip(
                *later_holders.find_passages_for_key(
                    key_windows, SHORT_SEEDS, min_words
                )
            )
        )

    by_key = Window.partitionBy("key")
    last_open_id = F.max(when(col("open_start") < col("open_end"), col("doc_id")))
    bundles = map_groups(spans, "shard", build_bundles, later_holders.BUNDLE_SCHEMA)
    windows = settled(
        map_groups(
            bundles, "bucket", filter_windows, later_holders.WINDOW_SCHEMA, ["closed"]
        )
        .withColumns(
            {
                "first_id": F.min("doc_id").over(by_key),
                "last_id": last_open_id.over(by_key),
            }
        )
        .filter((col("first_id") < col("last_id")) & (col("doc_id") <= col("last_id")))
        .drop("first_id", "last_id")
        .distinct()
        .withColumns({"chain": monotonically_increasing_id(), "source": lit(False)})
    )
    hashed_windows = windows.join(
        _fetch_word_hashes(texts, windows), ["chain", "source"]
    )
    num_tasks = windows.count() // WINDOWS_PER_TASK + 1
    return map_groups(
        hashed_windows,
        "key",
        align_windows,
        PASSAGE_SCHEMA,
        ["doc_id", "start", "end"],
        num_tasks,
    )


def find_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find passages of at least ``min_words`` that align with an earlier document at 80% identity.

    Each row has the word range ``start`` to ``end`` in ``doc_id``, the matching range in
    ``source_id``, and the number of ``edits`` between them. Passages in a document may overlap. A
    passage starts and ends with five unchanged words, and has such a run in every ``min_words``
    consecutive words. It is found even if parts of it occur in still earlier documents.

    Texts are processed in full; null or empty texts match nothing. A document is not compared with
    itself. Rows with a null ID are skipped, and for duplicate IDs the text that sorts last is used.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 2 * SHORT_SEEDS.size:
        raise ValueError(f"a passage has at least {2 * SHORT_SEEDS.size} words")
    texts = deduplicate_by_key(select_texts(docs))
    long_seed_size = 2 * min_words // 3
    is_long_enough = col("end") - col("start") >= min_words
    shapes = [SHORT_SEEDS, SeedShape(long_seed_size, min_words - long_seed_size + 1)]
    num_shards = _estimate_shard_count(texts, shapes)
    chains = _find_chains(texts, shapes, num_shards, min_words)
    passages = _align_chains(texts, chains, long_seed_size)
    fragments = passages.filter(~is_long_enough)
    if not fragments.isEmpty():
        rescan_ids = fragments.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        rescan_texts = settled(filter_by_ids(texts, rescan_ids), rows_per_task=1)
        rescan_shapes = [SeedShape(min_words, 1)]
        exact_chains = _find_chains(
            rescan_texts,
            rescan_shapes,
            _estimate_shard_count(rescan_texts, rescan_shapes),
            min_words,
        )
        passages = passages.union(_align_chains(rescan_texts, exact_chains, min_words))
    passages = passages.filter(is_long_enough)
    extra_passages = _find_passages_from_other_sources(
        texts, chains, passages, num_shards, min_words
    )
    return settled(passages.union(extra_passages).distinct())


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(chunk: pa.RecordBatch) -> Sequence:
    """Remove each span's words and their trailing whitespace from the text."""
    words = Words.of(chunk["text"])
    spans = list(map(_merge_spans, chunk["spans"].to_pylist()))
    texts = []
    for row, row_spans in enumerate(spans):
        end = words.origins[row + 1] - 1
        starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]], end
        )
        bounds = [
            words.origins[row],
            *(starts[i] for span in row_spans for i in span.values()),
            end,
        ]
        texts.append(
            b"".join(
                words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            ).decode()
        )
    return chunk["doc_id"], texts, spans, chunk["original"]


def _with_passages_removed(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, removed ``spans`` and the rest of the ``original`` row."""
    original = struct("*").withField("text", lit(None).cast("string")).alias("original")
    docs = deduplicate_by_key(docs).select("doc_id", "text", original)
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    spans = passages.groupBy("doc_id").agg(spans)
    spans = broadcast(spans) if fits_broadcast(passages) else spans
    # Both joins read the same columns, so Spark can reuse the exchange if the texts are shuffled.
    matched = select_texts(docs.join(spans, "doc_id"), "spans", "original")
    unmatched = docs.join(spans, "doc_id", "anti").withColumn("spans", array())
    return map_texts(
        matched, _remove_spans, matched.schema.toNullable().toDDL()
    ).unionByName(unmatched)


def clean_texts(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its cleaned ``text``, ``removed_words`` and ``removed_spans``."""
    word_count = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return _with_passages_removed(docs.select("doc_id", "text"), passages).select(
        "doc_id",
        "text",
        word_count.alias("removed_words"),
        col("spans").alias("removed_spans"),
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages, preserving all columns and dropping documents that become blank."""
    cleaned = _with_passages_removed(docs, passages)
    retained = cleaned.filter((F.size("spans") == 0) | col("text").rlike(r"\S"))
    row = col("original").withField("text", col("text"))
    return retained.select(row.alias("row")).select("row.*")
