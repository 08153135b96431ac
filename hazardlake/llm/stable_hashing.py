"""Multi-probe p-stable LSH for maximum inner product search.

Each hash quantizes a Gaussian projection into fixed-width slots (Datar et al., 2004). Near
neighbours outside a query's bucket usually lie just across a slot boundary, so the query also probes
buckets that differ by one slot in some hashes, in increasing order of squared distance to the
crossed boundaries (Lv et al., "Multi-probe LSH", 2007). Stored vectors are augmented with one extra
coordinate to equalize their norms, so the largest inner product has the smallest distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from hazardlake.llm.arrays import mix64

# Approximate initial bucket size. Tuning coarsens the buckets until the target recall is met.
VECTORS_PER_BUCKET = 64
MAX_PROBES = 2048
# Slot width as a multiple of the 90th percentile query-to-neighbour distance.
WIDTH_IN_DISTANCES = 3.0


def _normalize_and_pad_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


@dataclass(frozen=True)
class MultiProbeLsh:
    """LSH with ``tables`` tables, ``hashes`` hashes per table and ``probes`` total probes per query.

    The defaults give a single bucket, which is an exhaustive search. A bucket id modulo ``tables``
    is the index of its table.
    """

    dimensions: int
    max_norm: float
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    @cached_property
    def _random(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random projections, their offsets, and the per-hash multipliers that form bucket keys."""
        rng = np.random.default_rng(self.seed)
        total_hashes = self.tables * self.hashes
        multipliers = rng.integers(1 << 62, size=self.hashes)
        return (
            rng.standard_normal((self.dimensions + 1, total_hashes)),
            rng.random(total_hashes),
            multipliers,
        )

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _slots(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's key per table and its fractional offset within each hash's slot."""
        projections, offsets, multipliers = self._random
        positions = points @ projections / self.width + offsets
        slots, fractions = np.divmod(
            positions.reshape(len(points), self.tables, self.hashes), 1
        )
        return (slots.astype(np.int64) * multipliers).sum(axis=2), fractions

    def _numbered(self, keys: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        return (mix64(keys) >> 2).view(
            np.int64
        ) // self.tables * self.tables + table_ids

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each stored vector in each table."""
        return self._numbered(
            self._slots(self._lifted(vectors))[0], np.arange(self.tables)
        )

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query across all tables, most promising first.

        Perturbations are built one hash at a time by beam search. An unperturbed hash adds no cost,
        so pruning to the lowest-cost candidates at each step still gives the exact result.
        """
        keys, fractions = self._slots(_normalize_and_pad_queries(queries))
        table_ids = np.broadcast_to(np.arange(self.tables), keys.shape)
        costs = np.zeros(keys.shape)
        for hash_idx, multiplier in enumerate(self._random[2]):
            lower_distance = np.take_along_axis(
                fractions[:, :, hash_idx], table_ids, axis=1
            )
            costs = np.hstack(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2]
            )
            keys = np.hstack([keys, keys - multiplier, keys + multiplier])
            table_ids = np.tile(table_ids, 3)
            if costs.shape[1] > self.probes:
                best_idx = np.argpartition(costs, self.probes, axis=1)[:, : self.probes]
                candidates = keys, table_ids, costs
                keys, table_ids, costs = (
                    np.take_along_axis(array, best_idx, 1) for array in candidates
                )
        order = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(self._numbered(keys, table_ids), order, axis=1)

    def _probes_to_find(self, query: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        sequence = self.probe_sequences(query[None])[0]
        hits = self.buckets(neighbours)[:, sequence % self.tables] == sequence
        return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, self.probes + 1)

    def tuned(
        self,
        ground_truth: list[tuple[np.ndarray, np.ndarray]],
        num_vectors: int,
        num_tables: int,
        recall: float,
    ) -> MultiProbeLsh:
        """Return the configuration with the most hashes, then fewest probes, that meets ``recall``.

        ``ground_truth`` pairs each query with its true neighbours among ``num_vectors`` vectors. If
        no configuration meets the target, return ``self`` (by default an exhaustive search).
        """
        if not ground_truth:
            return self
        deltas = [
            self._lifted(neighbours) - _normalize_and_pad_queries(query[None])
            for query, neighbours in ground_truth
        ]
        distance = np.quantile(np.linalg.norm(np.vstack(deltas), axis=1), 0.9)
        width = WIDTH_IN_DISTANCES * max(float(distance), 1e-3)
        for num_hashes in range(
            max(1, round(math.log2(num_vectors / VECTORS_PER_BUCKET))), 0, -1
        ):
            candidate = replace(
                self,
                tables=num_tables,
                hashes=num_hashes,
                width=width,
                probes=MAX_PROBES,
            )
            required_probes = np.concatenate(
                [candidate._probes_to_find(*example) for example in ground_truth]
            )
            num_probes = int(np.quantile(required_probes, recall, method="higher"))
            if num_probes <= MAX_PROBES:
                return replace(candidate, probes=max(num_probes, num_tables))
        return self
