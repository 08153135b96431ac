"""Sorted hash arrays, written per shard by Spark tasks and memory-mapped by any worker.

Each shard is one Arrow file. Keys are sorted and stored without their leading bits, which are
implied by a bucket directory. Values are dictionary-encoded.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from hazardlake.llm.arrays import row_hashes, run_bounds
from hazardlake.llm.blocks import assign_shards
from hazardlake.sources.arrow_files import locate

# Buckets hold at most 2 ** _BUCKET_SIZE_BITS keys on average.
_BUCKET_SIZE_BITS = 4
# Stay below the OS limit on memory maps per process, commonly 65,530.
_MAX_MAPPED_SHARDS = 16_384


def _resolve_local_path(path: str) -> str:
    """Return a local path to the shard, caching remote files in the SparkFiles directory."""
    filesystem, fs_path = locate(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return fs_path
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, path).hex
    )
    if not os.path.exists(local_path):
        tmp_path = os.path.abspath(f"{local_path}.{uuid.uuid4().hex}")
        fs.copy_files(fs_path, tmp_path, source_filesystem=filesystem)
        os.replace(tmp_path, local_path)
    return local_path


@lru_cache(maxsize=_MAX_MAPPED_SHARDS)
def _memory_map_shard(path: str) -> list[np.ndarray]:
    with pa.memory_map(_resolve_local_path(path)) as file:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        ]


def _split_keys(
    keys: np.ndarray, bucket_bits: int, kept_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into a bucket index and a remainder of the next ``kept_bits`` bits."""
    remainders = (keys << bucket_bits) >> (64 - kept_bits)
    return (keys >> (64 - bucket_bits)).view(np.int64), remainders.astype(
        f"u{kept_bits // 8}"
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A map from 64-bit hashes to ``width`` integers, stored in ``shards`` files under ``folder``.

    With ``kept_bits=32``, about one lookup in 300 million collides with another key's entry.
    ``absent`` lists the empty shards, which have no file.
    """

    folder: str
    shards: int
    width: int
    kept_bits: int = 32
    absent: frozenset[int] = frozenset()

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard}.arrow"

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard from sorted ``keys`` and their ``values``, one column per key.

        The write is atomic, so a failed or duplicate task attempt cannot leave a corrupt shard.
        """
        bucket_bits = max(len(keys).bit_length() - _BUCKET_SIZE_BITS, 1)
        buckets, remainders = _split_keys(keys, bucket_bits, self.kept_bits)
        bucket_offsets = np.searchsorted(
            buckets, np.arange((1 << bucket_bits) + 1)
        ).astype(np.int32)
        codes, unique_hashes = pd.factorize(row_hashes(*values))
        # Code 0 is reserved for missing keys and decodes to zeros.
        dictionary = np.zeros((self.width, len(unique_hashes) + 1), np.int64)
        dictionary[:, codes + 1] = values
        codes = (codes + 1).astype(np.min_scalar_type(len(unique_hashes)))
        arrays = {
            "directory": bucket_offsets,
            "keys": remainders,
            "codes": codes,
            "values": dictionary,
        }
        batch = pa.record_batch(
            {name: [array.ravel()] for name, array in arrays.items()}
        )
        filesystem, fs_path = locate(self._path(shard))
        filesystem.create_dir(fs_path.rpartition("/")[0])
        tmp_path = f"{fs_path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(tmp_path, fs_path)

    def _search(self, shard: int, keys: np.ndarray) -> np.ndarray:
        bucket_offsets, stored_keys, codes, dictionary = _memory_map_shard(
            self._path(shard)
        )
        buckets, remainders = _split_keys(
            keys, len(bucket_offsets).bit_length() - 1, self.kept_bits
        )
        low = bucket_offsets[buckets].astype(np.int64)
        size = bucket_offsets[buckets + 1] - low
        for _ in range(int(size.max() - 1).bit_length()):
            half = size >> 1
            low += half * (stored_keys.take(low + half, mode="clip") <= remainders)
            size -= half
        found = (size > 0) & (stored_keys.take(low, mode="clip") == remainders)
        return dictionary.reshape(self.width, -1).take(
            codes.take(low, mode="clip") * found, axis=1
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        shard_ids = assign_shards(keys, self.shards)
        sort_indices = np.argsort(shard_ids, kind="stable")
        values = np.zeros((len(keys), self.width), np.int64)
        for start, end in pairwise(run_bounds(shard_ids[sort_indices])):
            key_indices = sort_indices[start:end]
            if (shard := int(shard_ids[key_indices[0]])) not in self.absent:
                values[key_indices] = self._search(shard, keys[key_indices]).T
        return values.T
