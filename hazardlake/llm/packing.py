"""Pack documents into fixed-length context windows with a consistent source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In
every round a queue is credited its share of one window (its quantum), emits that many whole tokens,
and carries the remainder forward as its deficit. The interleaved stream is split into windows, so
only the last window has padding. Since documents may be split at any token, the deficits before any
round can be derived from the queue totals alone, so each partition computes its part of the
schedule independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from hazardlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from hazardlake.llm.encoding import Encoder
from hazardlake.llm.frames import (
    Batches,
    Output,
    map_partitions,
    map_texts,
    select_texts,
)
from hazardlake.operators.skew import broadcast_if_small, lookup_join
from hazardlake.session import checkpoint

# Quanta and deficits are fixed-point token counts with this many fractional bits.
FRACTION_BITS = 24
# Approximate number of documents per block in the prefix sum that computes queue positions.
DOCUMENTS_PER_BLOCK = 2_000
_TOKENS_PER_BATCH = 1 << 20

PIECE_SCHEMA = """doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


def _compute_token_budget(
    rounds: np.ndarray, quantum: np.ndarray, deficit: np.ndarray
) -> np.ndarray:
    """Return ``deficit + rounds * quantum`` in whole tokens, avoiding overflow on long schedules."""
    whole, fraction = np.divmod(quantum, 1 << FRACTION_BITS)
    return rounds * whole + ((deficit + rounds * fraction) >> FRACTION_BITS)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule, stored as one row per phase and one column per queue.

    A phase ends with the round that exhausts a queue. That queue's share is then redistributed to
    the others, which keep their deficits. The last row of ``sent`` holds the totals.
    """

    sent: np.ndarray
    deficits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> RoundRobinSchedule:
        """Build a schedule that drains queues of ``totals`` tokens in proportion to ``weights``."""
        scale = 1 << FRACTION_BITS
        targets = np.array([total * scale for total in totals], object)
        credits = [np.zeros(len(totals), object)]
        quanta = []
        while (active := credits[-1] < targets).any():
            shares = np.where(active, weights, 0.0)
            quantum = (
                np.ceil(shares / shares.sum() * window * scale)
                .astype(np.int64)
                .astype(object)
            )
            rounds = min(-((credits[-1] - targets)[active] // quantum[active]))
            credits.append(np.minimum(credits[-1] + rounds * quantum, targets))
            quanta.append(quantum)
        accrued = np.array(credits)
        return cls(
            *(
                np.array(field, np.int64)
                for field in (accrued // scale, accrued % scale, quanta)
            )
        )

    def _sent_before(self, phase: int, queue: int, rounds: np.ndarray) -> np.ndarray:
        budget = _compute_token_budget(
            rounds, self.quanta[phase, queue], self.deficits[phase, queue]
        )
        return np.minimum(self.sent[phase, queue] + budget, self.sent[phase + 1, queue])

    def _turns(
        self, phase: int, queue: int, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        phase_start, phase_end = self.sent[phase : phase + 2, queue]
        tokens_per_round = self.quanta[phase, queue] / (1 << FRACTION_BITS)
        deficit = self.deficits[phase, queue] / (1 << FRACTION_BITS)

        def position_to_round(positions: np.ndarray) -> np.ndarray:
            estimate = np.maximum(
                np.rint((positions + 1 - phase_start - deficit) / tokens_per_round), 1
            )
            estimate = estimate.astype(np.int64)
            return estimate - (self._sent_before(phase, queue, estimate) > positions)

        span_ids = np.flatnonzero((starts < phase_end) & (ends > phase_start))
        starts = np.maximum(starts[span_ids], phase_start)
        ends = np.minimum(ends[span_ids], phase_end)
        if tokens_per_round < 1:
            # This queue skips rounds and emits at most one token per round, so enumerate tokens.
            counts = ends - starts
            rounds = position_to_round(concat_ranges(starts, counts))
        else:
            counts = position_to_round(ends - 1) - position_to_round(starts) + 1
            rounds = concat_ranges(position_to_round(starts), counts)
        span_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
        turn_start = np.maximum(
            self._sent_before(phase, queue, rounds), starts[span_idx]
        )
        turn_end = np.minimum(
            self._sent_before(phase, queue, rounds + 1), ends[span_idx]
        )
        stream_pos = turn_start.copy()
        for other_queue in range(self.sent.shape[1]):
            if other_queue != queue:
                stream_pos += self._sent_before(
                    phase, other_queue, rounds + (other_queue < queue)
                )
        return np.stack(
            [span_ids[span_idx], turn_start, turn_end - turn_start, stream_pos]
        )

    def turns(self, queue: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Split a queue's token spans at round-robin turn boundaries.

        The result has one column per part and four rows: span index, position in the queue,
        length, and position in the interleaved stream of all queues.
        """
        sent = self.sent[:, queue]
        phases = np.flatnonzero(sent[:-1] < sent[1:])
        return np.hstack([self._turns(phase, queue, starts, ends) for phase in phases])


def _encode_documents(docs: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Tokenize each document and assign a unique ``row`` id. Token ids use 16 bits if they fit."""

    def encode(chunk: pa.RecordBatch) -> Sequence:
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
        offsets = offsets + np.arange(len(offsets))
        packed = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
        return chunk["doc_id"], chunk["source"], np.diff(offsets), packed

    texts = select_texts(docs, col("source").cast("string"))
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    encoded = map_texts(texts, encode, schema)
    return checkpoint(encoded.withColumn("row", monotonically_increasing_id()))


def _source_queue_id(sources: Sequence[str]) -> Column:
    """Map listed sources to queue ids starting at 1, and all others to the shared queue 0."""
    source_array = lit(list(sources)).cast("array<string>")
    return coalesce(array_position(source_array, col("source")), lit(0))


def _get_largest_sources(sizes: DataFrame, limit: int) -> list[str]:
    totals = (
        sizes.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    return [row.source for row in totals.orderBy(desc("size"), "source").take(limit)]


def _with_cumulative_offset(
    df: DataFrame, group_col: str, order: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``size_col`` within each ``group_col`` group.

    Rows are sorted by ``block``, then by the ``order`` columns.
    """

    def exclusive_prefix_sum(window_spec: Window) -> Column:
        running_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(size_col).over(running_window) - col(size_col)

    block_offset = exclusive_prefix_sum(Window.partitionBy(group_col).orderBy("block"))
    row_offset = exclusive_prefix_sum(
        Window.partitionBy(group_col, "block").orderBy(*order)
    )
    blocks = (
        df.groupBy(group_col, "block")
        .agg(F.sum(size_col).alias(size_col))
        .select(group_col, "block", block_offset.alias("carried"))
    )
    return df.join(blocks, [group_col, "block"]).withColumn(
        "position", col("carried") + row_offset
    )


def _compute_queue_positions(sizes: DataFrame, doc_counts: Sequence[int]) -> DataFrame:
    """Return the ``queue`` and ``parts`` of each ``row``; a single part covers the whole document."""
    block_counts = lit(
        [max(1, math.ceil(count / DOCUMENTS_PER_BLOCK)) for count in doc_counts]
    )
    docs = sizes.withColumn(
        "block", pmod("draw", get(block_counts, col("queue").cast("int")))
    )
    start = lit(0).cast("bigint").alias("start")
    length = col("doc_tokens").alias("length")
    parts = array(struct(start, length, "position")).alias("parts")
    return _with_cumulative_offset(docs, "queue", ["draw", "row"], "doc_tokens").select(
        "row", "queue", parts
    )


def _compute_shared_queue_positions(sizes: DataFrame, rounds: float) -> DataFrame:
    """Return each row's ``parts`` in the shared queue, interleaving its sources over ``rounds``.

    Each source has its own quantum and deficit, stored as columns to support any number of sources.
    Initial deficits are randomized so that equally small sources do not all emit in the same round.
    """
    keyed_sizes = sizes.withColumn("source", to_json(struct("source")))
    sources = keyed_sizes.groupBy("source").agg(
        ceil(F.count("*") / DOCUMENTS_PER_BLOCK).alias("blocks"),
        (F.sum("doc_tokens") / rounds).alias("quantum"),
        (pmod(F.min("draw"), lit(1 << FRACTION_BITS)) / (1 << FRACTION_BITS)).alias(
            "deficit"
        ),
    )
    docs = lookup_join(keyed_sizes, sources, ["source"], ["row"])
    docs = docs.withColumn("block", pmod("draw", "blocks"))
    docs = _with_cumulative_offset(docs, "source", ["draw", "row"], "doc_tokens")
    doc_start, quantum, deficit, step = map(
        col, ("position", "quantum", "deficit", "step")
    )
    doc_end = doc_start + col("doc_tokens")

    def position_to_round(position: Column) -> Column:
        return ceil((position + 1 - deficit) / quantum) - 1

    def count_sent_before(step: Column) -> Column:
        sent = when(quantum < 1, step).otherwise(floor(step * quantum + deficit))
        return least(greatest(sent, doc_start), doc_end) - doc_start

    # A source with a quantum below one token skips rounds, so step by token; otherwise by round.
    doc_rounds = sequence(
        position_to_round(doc_start) - 1, position_to_round(doc_end) + 1
    )
    steps = when(quantum < 1, sequence(doc_start, doc_end - 1)).otherwise(doc_rounds)
    turns = docs.withColumn("step", explode(steps)).select(
        "row",
        "queue",
        "source",
        doc_start.alias("first"),
        when(quantum < 1, position_to_round(step)).otherwise(step).alias("block"),
        count_sent_before(step).alias("start"),
        (count_sent_before(step + 1) - count_sent_before(step)).alias("length"),
    )
    positions = _with_cumulative_offset(
        turns.filter("length > 0"), "queue", ["source", "first", "start"], "length"
    )
    parts = collect_list(struct("start", "length", "position")).alias("parts")
    return positions.groupBy("row", "queue").agg(parts)


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobinSchedule, window: int
) -> Sequence:
    """Split one queue's documents at turn boundaries, then at window boundaries."""
    queue = docs["queue"][0].as_py()
    sizes = docs["doc_tokens"].to_numpy()
    starts, lengths, positions = (
        field.to_numpy() for field in docs["parts"].flatten().flatten()
    )
    part_idx, queue_pos, length, stream_pos = schedule.turns(
        queue, positions, positions + lengths
    )
    counts = (stream_pos + length - 1) // window - stream_pos // window + 1
    turn_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    seq_id = concat_ranges(stream_pos // window, counts)
    piece_pos = np.maximum(stream_pos[turn_idx], seq_id * window)
    length = (
        np.minimum((stream_pos + length)[turn_idx], (seq_id + 1) * window) - piece_pos
    )
    doc_idx = docs["parts"].value_parent_indices().to_numpy()[part_idx[turn_idx]]
    start = (queue_pos - stream_pos + (starts - positions)[part_idx])[
        turn_idx
    ] + piece_pos
    uint32_buffers = [
        np.frombuffer(ids, f"<u{len(ids) // size}").astype("<u4").tobytes()
        for ids, size in zip(docs["ids"].to_pylist(), sizes)
    ]
    byte_ranges = zip(
        doc_idx.tolist(), (4 * start).tolist(), (4 * (start + length)).tolist()
    )
    ids = [uint32_buffers[i][low:high] for i, low, high in byte_ranges]
    metadata = docs["doc_id"].take(doc_idx), docs["source"].take(doc_idx)
    return *metadata, start, length, sizes[doc_idx], seq_id, piece_pos % window, ids


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    max_queues: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``text``, ``source``), returning one row per piece.

    A piece holds a document's token ``ids`` (32-bit little-endian) beginning at ``start``, and is
    placed at ``offset`` in window ``sequence_id``. Each document is terminated by ``end_id``.

    ``weights`` sets the target mixture; unlisted sources share one queue with ``other_weight``. If
    omitted, sources are weighted by token count, so the mixture stays constant throughout: the
    ``max_queues`` largest get dedicated queues, and the rest share one. Within the shared queue, a
    second round-robin interleaves sources in proportion to their token counts. Each source's
    documents are shuffled by ``seed``, independently of the input partitioning.

    Null and empty texts encode to just ``end_id``, long texts span multiple windows, and null
    sources go to the shared queue. All rows are packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces no pieces.
    """
    if window < 1 or min([other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("the window and all weights must be positive")
    encoded = _encode_documents(docs, encoder, end_id)
    shuffle_key = xxhash64(lit(seed), "doc_id", "source", "ids").alias("draw")
    sizes = checkpoint(encoded.select("row", "source", "doc_tokens", shuffle_key))
    sources = (
        _get_largest_sources(sizes, max_queues) if weights is None else list(weights)
    )
    sizes = sizes.withColumn("queue", _source_queue_id(sources))
    doc_counts = [0] * (len(sources) + 1)
    token_counts = [0] * (len(sources) + 1)
    for queue, *counts in (
        sizes.groupBy("queue").agg(F.count("*"), F.sum("doc_tokens")).collect()
    ):
        doc_counts[queue], token_counts[queue] = counts
    queue_weights = (
        token_counts if weights is None else [other_weight, *weights.values()]
    )
    schedule = RoundRobinSchedule.plan(token_counts, queue_weights, window)

    def split_batches(batches: Batches) -> Output:
        for batch in batches:
            queues = batch["queue"].to_numpy()
            order = np.argsort(queues, kind="stable")
            chunk_ids = (
                np.cumsum(batch["doc_tokens"].to_numpy()[order]) // _TOKENS_PER_BATCH
            )
            for start, end in pairwise(run_bounds(queues[order], chunk_ids)):
                yield _split_into_pieces(batch.take(order[start:end]), schedule, window)

    shared_sizes = sizes.filter("queue = 0")
    if doc_counts[0] and len(shared_sizes.select("source").distinct().take(2)) > 1:
        rounds = token_counts[0] * (1 << FRACTION_BITS) / int(schedule.quanta[0, 0])
        dedicated = _compute_queue_positions(sizes.filter("queue > 0"), doc_counts)
        positions = dedicated.union(
            _compute_shared_queue_positions(shared_sizes, rounds)
        ).hint("merge")
    else:
        positions = broadcast_if_small(_compute_queue_positions(sizes, doc_counts))
    return map_partitions(encoded.join(positions, "row"), split_batches, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Assemble pieces into one row per window, with padded ``ids`` and piece offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))

    def assemble(batches: Batches) -> Output:
        for batch in batches:
            for start in range(
                0, batch.num_rows, chunk_size := max(1, _TOKENS_PER_BATCH // window)
            ):
                chunk = batch.slice(start, chunk_size)
                ids = [
                    np.frombuffer(b"".join(parts), "<i4")
                    for parts in chunk["ids"].to_pylist()
                ]
                padded = [
                    np.pad(x, (0, window - len(x)), constant_values=pad_id) for x in ids
                ]
                yield chunk["sequence_id"], list(map(len, ids)), chunk["offset"], padded

    schema = "sequence_id bigint, n_tokens bigint, piece_offsets array<bigint>, ids array<int>"
    parts = windows.select("sequence_id", "pieces.offset", "pieces.ids")
    return map_partitions(parts, assemble, schema)
