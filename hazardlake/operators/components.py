"""Connected components by iterative graph contraction.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), sped up by first merging connected nodes locally within each task.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from hazardlake.session import checkpoint

# Arrow batches held in memory per task: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100

Batches = Iterator[pa.RecordBatch]


def _make_local_contractor(seed: int) -> Callable[[Batches], Batches]:
    """Build a function that maps each node to the root of its component within a chunk of edges.

    The root is the node with the smallest hashed id. The hash is bijective and depends on the
    seed, so even a path of increasing ids shrinks by a constant fraction per iteration. The
    function is a closure, so it is serialized to executors by value.
    """
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)

    def contract(batches: Batches) -> Batches:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            ids = np.concatenate(endpoints)
            hashes = (ids.view(np.uint64) * multiplier).view(np.int64)
            ranks, first_index, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            left, right = np.split(inverse, 2)
            root = np.arange(len(ranks))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root[root] != root).any():
                    root = root[root]
                left, right = root[left], root[right]
            nodes = ids[first_index]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    return contract


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the ``source``-``target`` edges with its ``component``.

    Node ids are bigints, and each component is labelled with one of its node ids. The number of
    iterations is logarithmic in the graph size regardless of its diameter, and a node's edges never
    need to be in the same task. Each iteration is checkpointed to the shared directory.
    """
    edges = edges.select("source", "target")
    mappings: list[DataFrame] = []
    while True:
        contract = _make_local_contractor(len(mappings))
        assignments = checkpoint(
            edges.mapInArrow(contract, "node bigint, root bigint, rank bigint")
            .groupBy("node")
            .agg(
                min_by("root", "rank").alias("component"),
                (F.min("rank") != F.max("rank")).alias("disputed"),
            )
        )
        mappings.append(mapping := assignments.drop("disputed"))
        # Converged once all chunks agree on each node's label: every edge's endpoints then match.
        if not assignments.filter("disputed").count():
            break
        edges = checkpoint(
            edges.join(mapping.toDF("source", "left"), "source")
            .join(mapping.toDF("target", "right"), "target")
            .filter(col("left") != col("right"))
            .select(least("left", "right"), greatest("left", "right"))
            .toDF("source", "target")
            .distinct()
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels
