"""Shuffle large numbers of integer rows as compressed blocks.

A corpus has about as many n-grams as words. As Spark rows they would take several times the space
of the text, so each task packs all its rows for a shard into a single binary value. With very many
shards those values would be tiny, so rows are then routed through relay shards. Each shuffle has a
bounded fan-out, which keeps the block size independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from hazardlake.llm.arrays import lengths_to_offsets, row_hashes, run_bounds
from hazardlake.llm.frames import Batches, Output, map_groups

BLOCK_SCHEMA = "shard bigint, block binary"
# Maximum number of blocks that one batch of rows is split into.
MAX_FAN_OUT = 2048


def encode_blocks(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[bytes]]:
    """Encode 64-bit columns as one ``BLOCK_SCHEMA`` row per run of equal ``shard_ids``.

    Bytes of equal significance are compressed together. The first column is delta-encoded, which
    gives small values if the rows of a shard are sorted by it.
    """
    bounds = run_bounds(shard_ids)
    run_starts = bounds[:-1]
    first_column, *other_columns = (
        np.ascontiguousarray(column).view("<u8") for column in columns
    )
    deltas = np.diff(first_column, prepend=np.uint64(0))
    deltas[run_starts] = first_column[run_starts]
    widths = [
        max(1, -(-int(column.max(initial=0)).bit_length() // 8))
        for column in (deltas, *other_columns)
    ]
    planes = [
        column.view(np.uint8)[byte::8].copy()
        for column, width in zip((deltas, *other_columns), widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_block(start: int, end: int) -> bytes:
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [bytes([len(widths), *widths])]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    return shard_ids[run_starts].astype(np.int64), [
        compress_block(*span) for span in pairwise(bounds.tolist())
    ]


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into an int64 matrix with one row per encoded column."""
    widths = list(block[1 : 1 + block[0]])
    planes = np.frombuffer(zstandard.decompress(block[1 + len(widths) :]), np.uint8)
    planes = planes.reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1]), "<i8")
    for column, (start, end) in zip(columns, pairwise(lengths_to_offsets(widths))):
        for byte, plane in enumerate(planes[start:end]):
            column.view(np.uint8)[byte::8] = plane
    np.cumsum(columns[0], out=columns[0])
    return columns


def decode_blocks(batches: Batches) -> np.ndarray:
    """Decode all blocks of a shard into an int64 matrix with one row per encoded column."""
    blocks = (block for batch in batches for block in batch["block"].to_pylist())
    return np.concatenate([decode_block(block) for block in blocks], axis=1)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each hash in the smallest dtype, which NumPy sorts fastest."""
    return (hashes.view(np.uint64) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )


def _encode_routed_blocks(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> Sequence:
    """Encode the rows for each range of ``span`` shards, addressed to a pseudorandom shard in it.

    This balances the load: each shard relays about as many rows as it finally receives.
    """
    next_hop = shard_ids
    if span > 1:
        shard_ids = shard_ids.astype(np.int64)
        next_hop = (
            shard_ids // span * span + int(row_hashes(shard_ids, *columns).sum()) % span
        )
        columns = [*columns, shard_ids]
    order = np.argsort(next_hop, kind="stable")
    return encode_blocks(next_hop[order], [column[order] for column in columns])


def _relay_blocks(span: int, _: int, batches: Batches) -> Output:
    *columns, shard_ids = decode_blocks(batches)
    yield _encode_routed_blocks(shard_ids, columns, span)


class ShardRouter:
    """Routes rows to ``num_shards`` shards through one or more shuffles.

    An equal number of negative shard IDs may be used for rows with different columns.
    """

    def __init__(self, num_shards: int) -> None:
        self.shards = num_shards
        # Number of destination shards that a block still covers at each shuffle.
        self._spans = [1]
        while num_shards > self._spans[0] * MAX_FAN_OUT:
            self._spans.insert(0, self._spans[0] * MAX_FAN_OUT)

    @property
    def shuffles(self) -> int:
        """The number of shuffles that each row goes through."""
        return len(self._spans)

    def send(self, shard_ids: np.ndarray, columns: Sequence[np.ndarray]) -> Sequence:
        """Encode 64-bit columns as ``BLOCK_SCHEMA`` rows for the first shuffle toward ``shard_ids``."""
        return _encode_routed_blocks(shard_ids, columns, self._spans[0])

    def receive(
        self, blocks: DataFrame, func: Callable[[int, np.ndarray], Output], schema: str
    ) -> DataFrame:
        """Shuffle the blocks to their shards and apply ``func`` to each shard's ID and columns."""
        for span in self._spans[1:]:
            blocks = map_groups(
                blocks, "shard", partial(_relay_blocks, span), BLOCK_SCHEMA
            )
        return map_groups(
            blocks,
            "shard",
            lambda shard_id, batches: func(shard_id, decode_blocks(batches)),
            schema,
        )
