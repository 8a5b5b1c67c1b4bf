"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each round merges every node into its first neighbour under a new pseudo-random ordering. This shrinks
any graph, including long chains, by a constant factor, so there are O(log nodes) rounds, each smaller
than the last. High-degree nodes add no cost, because taking the minimum supports partial aggregation.

Before each round, every task replaces the edges in its partition with star graphs that connect the same
nodes (Lattanzi, Moseley, Suri and Vassilvitskii, SPAA 2011), so dense graphs converge in one or two rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.workspace import materialize, materialize_with_count

# Number of Arrow batches of edges that a task converts to stars at a time, which bounds its memory use.
BATCHES_PER_STEP = 200

_ENDS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for undirected ``(source, target)`` edges; a label is an arbitrary component member."""
    edges = materialize(_build_local_stars(_deduplicate_edges(edges), seed=0), "edges")
    rounds: list[tuple[DataFrame, int]] = []
    while True:
        leaders, node_count = materialize_with_count(
            _assign_representatives(edges, seed=len(rounds)), "leaders"
        )
        size_bytes = node_count * NARROW_ROW_BYTES
        rounds.append((leaders, size_bytes))
        for endpoint in _ENDS:
            edges = lookup(
                edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint, size_bytes
            ).drop(endpoint)
        contracted_edges = _deduplicate_edges(edges).filter("source != target")
        edges, edge_count = materialize_with_count(
            _build_local_stars(contracted_edges, seed=len(rounds)), "edges"
        )
        if not edge_count:
            break
    labels, size_bytes = rounds.pop()
    for leaders, leaders_bytes in reversed(rounds):
        joined = lookup(
            leaders, labels.toDF("leader", "label"), "leader", size_bytes, "left"
        )
        labels = joined.select("node", coalesce("label", "leader"))
        size_bytes = leaders_bytes
    return labels.toDF("node", "label")


def _place(node_col: str, seed: int) -> Column:
    """Return a node's pseudo-random sort key for one round."""
    return xxhash64(lit(seed), node_col)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    return edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    ).distinct()


def _assign_representatives(stars: DataFrame, seed: int) -> DataFrame:
    """Assign each node the star centre with the lowest sort key, as it may appear in stars from several tasks."""
    return stars.groupBy(col("source").alias("node")).agg(
        min_by("target", _place("target", seed)).alias("leader")
    )


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Link each node to the node with the lowest sort key in its task-local component, which may be itself."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_STEP)):
            endpoints, sort_keys = np.split(
                np.concatenate(
                    [column.to_numpy() for column in pa.Table.from_batches(chunk)]
                ),
                2,
            )
            nodes, first_seen, node_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            sort_order = np.argsort(sort_keys[first_seen])
            centres = _min_component_labels(
                np.argsort(sort_order)[node_indices].reshape(2, -1), len(nodes)
            )
            yield pa.record_batch(
                {"source": nodes[sort_order], "target": nodes[sort_order][centres]}
            )

    with_sort_keys = edges.select(
        *_ENDS,
        *(_place(endpoint, seed).alias(f"{endpoint}_place") for endpoint in _ENDS),
    )
    return with_sort_keys.mapInArrow(to_stars, "source bigint, target bigint")


def _min_component_labels(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component. Each column of ``endpoints`` is an edge."""
    roots = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
