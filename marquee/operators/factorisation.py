"""Alternating least squares (ALS) on a bipartite graph with a left and a right side, such as users and movies.

The nodes of each side are hash-partitioned into blocks. An edge is stored with its left node, unless that node's degree
is too high for one block; then it is stored with its right node (hybrid cut: Chen, Shi, Chen and Chen, EuroSys 2015).
In each half-step, a block solves for its own nodes using its local edges and the partial normal-equation sums from
other blocks. It replies to those blocks with the updated vectors, and sends its own partial sums to the other side.

Edge blocks are never reshuffled, nothing is broadcast or collected, and a node of any degree can be spread across all
blocks. Initial vectors depend only on the seed and id, so the number of blocks affects only floating-point rounding.

A task reads its packed edges and messages without copying, and processes them in fixed-size chunks. It runs only one
Python UDF: a second would start another worker per core, which holds on to its memory when idle.
If a node's edges in a block take less space than their sums, the raw edges are sent instead. A block therefore
sends at most ``rank + 2`` values per edge, excluding ids, regardless of the number of nodes on the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marquee.operators.joins import NARROW_ROW_BYTES, lookup
from marquee.operators.least_squares import to_float_list_array, solve_ridge
from marquee.operators.sizing import task_count
from marquee.operators.tiling import hash_bucket
from marquee.workspace import cached, materialize, materialize_with_count

EDGES_PER_BLOCK = 2_000_000
MOST_EDGES_PER_NODE = 500_000

# Checkpoint interval for messages. Bounds both the plan depth and the recomputation after an executor is lost.
ITERATIONS_PER_CUT = 4

_LEAST_EDGES_PER_BLOCK = 50_000
_LEFT, _RIGHT = 0, 1
# Sentinel destination for messages that hold a block's final vectors.
_RESULT = -1

_NODES_PER_STRIP = 4_096
_EDGES_PER_STRIP = 8_192
# Bounds memory while packing a block: only about this many edges are held as 64-bit values at a time.
_EDGES_PER_RUN = 65_536


class _Adjacency(NamedTuple):
    """A block's edges in CSR format, grouped by one endpoint. Node ``n`` has edges ``starts[n] : starts[n + 1]``.

    ``homes`` holds each node's block id, and ``partners`` holds indices into the opposite side's ``ids``.
    """

    ids: np.ndarray
    homes: np.ndarray
    starts: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


# Arrays are serialised as binary so that Spark copies a block's data in bulk rather than element by element.
_INDEX_ARRAYS = {"ids": np.int64, "homes": np.int32, "starts": np.int64}
# NumPy dtype kind of each per-edge array. The item size is the smallest that fits the block's values.
_EDGE_ARRAYS = {"partners": "u", "counts": "i", "totals": "f"}
_MESSAGE_ARRAYS = {
    "vectors": np.float64,
    "ids": np.int64,
    "list_sizes": np.int32,
    "listed": np.float64,
    "sums": np.float64,
    "gram": np.float64,
}
_EDGE_SCHEMA = "block int, side int, is_own boolean, " + ", ".join(
    f"{name} binary" for name in _Adjacency._fields
)
_MESSAGE_SCHEMA = "block int, sender int, " + ", ".join(
    f"{name} binary" for name in _MESSAGE_ARRAYS
)
_VECTOR_SCHEMA = "is_left boolean, id bigint, row_count bigint, vector array<float>"


class Objective(NamedTuple):
    """ALS settings. A node's L2 penalty is ``ridge`` per row; ``implicit`` treats values as interaction strengths."""

    rank: int
    ridge: float
    implicit: bool
    seed: int


class BlockedEdges:
    """``(left, right, value)`` rows, read once and partitioned into blocks for reuse across fits."""

    def __init__(self, rows: DataFrame) -> None:
        aggregates = F.count("*").alias("rows"), F.sum("value").alias("total")
        pairs = (
            rows.toDF("left", "right", "value")
            .groupBy("left", "right")
            .agg(*aggregates)
        )
        edges, edge_count = materialize_with_count(pairs, "edges")
        self._blocks = task_count(
            rows.sparkSession, edge_count, _LEAST_EDGES_PER_BLOCK, EDGES_PER_BLOCK
        )
        is_left = col("side") == _LEFT
        own_id, other_id = (
            when(is_left, col(a)).otherwise(col(b))
            for a, b in (("left", "right"), ("right", "left"))
        )
        edges, side_count = _assign_edge_side(edges, edge_count)
        with_blocks = edges.select(
            hash_bucket(self._blocks, own_id),
            "side",
            own_id,
            other_id,
            hash_bucket(self._blocks, other_id),
            "rows",
            "total",
        ).toDF("block", "side", "own", "other", "other_block", "rows", "total")
        # Use one partition per (side, block) so that Spark does not have to sort the edges into groups.
        by_block = with_blocks.repartitionById(
            side_count * self._blocks, col("side") * self._blocks + col("block")
        )
        self._packed = materialize(
            by_block.mapInArrow(_pack_edges, _EDGE_SCHEMA), "blocks"
        )

    def factorise(self, objective: Objective, iterations: int) -> DataFrame:
        """Return ``(is_left, id, row_count, vector)`` per node. Each iteration solves the right side, then the left."""
        with cached(self._dealt(self._packed)) as packed:
            # Populate the cache first; the planner only uses its partitioning once it is materialised.
            packed.write.format("noop").mode("append").save()

            def apply_cogrouped(
                side: int,
                inbox: DataFrame,
                step_fn: Callable[..., pa.Table],
                schema: str,
            ) -> DataFrame:
                own_edges = packed.where(col("side") == side).groupBy("block")
                cogrouped = own_edges.cogroup(self._dealt(inbox).groupBy("block"))
                return cogrouped.applyInArrow(
                    lambda key, edges, messages: step_fn(key, edges, messages), schema
                )

            def solve_side(
                side: int, inbox: DataFrame, reports: bool = False
            ) -> DataFrame:
                return apply_cogrouped(
                    side,
                    inbox,
                    partial(_run_half_step, objective, self._blocks, True, reports),
                    _MESSAGE_SCHEMA,
                )

            right_messages = packed.sparkSession.read.schema(_MESSAGE_SCHEMA).parquet()
            for remaining in reversed(range(iterations)):
                right_messages = solve_side(
                    _RIGHT, solve_side(_LEFT, right_messages), reports=not remaining
                )
                if remaining % ITERATIONS_PER_CUT == 0:
                    right_messages = materialize(right_messages, "messages")
            is_result = col("block") == _RESULT
            last_step = partial(_solve_left_vectors, objective, self._blocks)
            left = apply_cogrouped(
                _LEFT, right_messages.where(~is_result), last_step, _VECTOR_SCHEMA
            )
            right = right_messages.where(is_result).mapInArrow(
                partial(_decode_right_vectors, objective.rank), _VECTOR_SCHEMA
            )
            return materialize(left.union(right), "vectors")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._blocks, "block")


def initialize_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate initial vectors with values between 0 and 1 from a SplitMix64 hash of the seed, id and dimension."""
    state = np.zeros((len(ids), rank), np.uint64)
    for hash_input in (
        np.uint64(seed % (1 << 64)),
        np.arange(rank, dtype=np.uint64),
        ids.view(np.uint64)[:, None],
    ):
        state = (state ^ hash_input) + np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state / 2.0**64


def _assign_edge_side(edges: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Add a ``side`` column for the side that stores each edge, and also return the number of sides in use."""
    if count <= MOST_EDGES_PER_NODE:
        return edges.withColumn("side", lit(_LEFT)), 1
    hubs = edges.groupBy("left").count().where(col("count") > MOST_EDGES_PER_NODE)
    hubs, hub_count = materialize_with_count(
        hubs.select("left", lit(_RIGHT).alias("side")), "hubs"
    )
    with_side = lookup(
        edges, hubs, "left", hub_count * NARROW_ROW_BYTES, "left"
    ).fillna(_LEFT, ["side"])
    return with_side, 2 if hub_count else 1


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a block's edges into one CSR row per side. Other-side nodes are sorted by block, like incoming vectors."""
    seen_ids = {name: np.zeros(0, np.int64) for name in ("own", "other")}
    chunks: dict[str, list[np.ndarray]] = {
        name: [] for name in ("own", "other", "other_block", "rows", "total")
    }
    for table in _coalesce_batches(batches):
        key = {name: table[name][:1].to_numpy() for name in ("block", "side")}
        for name, column_chunks in chunks.items():
            values = table[name].to_numpy()
            if name in seen_ids:
                seen_ids[name], values = _encode_ids(seen_ids[name], values)
            column_chunks.append(
                _downcast_floats(values)
                if name == "total"
                else _downcast_integers(values)
            )
    if not chunks["own"]:
        return
    other_blocks = np.empty(len(seen_ids["other"]), np.int32)
    other_blocks[np.concatenate(chunks["other"])] = np.concatenate(
        chunks.pop("other_block")
    )
    own_order = np.argsort(seen_ids["own"])
    other_order = np.lexsort((seen_ids["other"], other_blocks))
    own_idx = _remap_indexes(chunks.pop("own"), own_order)
    other_idx = _remap_indexes(chunks.pop("other"), other_order)
    counts, totals = (np.concatenate(chunks.pop(name)) for name in ("rows", "total"))

    def build_row(
        is_own: bool,
        ids: np.ndarray,
        block_ids: np.ndarray,
        nodes: np.ndarray,
        partners: np.ndarray,
    ) -> dict:
        edges = _Adjacency(
            ids,
            block_ids,
            *_group_edges_by_node(nodes, len(ids), partners, counts, totals),
        )
        packed = {
            name: _to_binary_array(values, [len(values)])
            for name, values in edges._asdict().items()
        }
        return {**key, "is_own": [is_own], **packed}

    yield pa.record_batch(
        build_row(
            True,
            seen_ids["own"][own_order],
            np.repeat(key["block"], len(own_order)),
            own_idx,
            other_idx,
        )
    )
    yield pa.record_batch(
        build_row(
            False,
            seen_ids["other"][other_order],
            other_blocks[other_order],
            other_idx,
            own_idx,
        )
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``_EDGES_PER_RUN`` edges. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _EDGES_PER_RUN:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _downcast_floats(values: np.ndarray) -> np.ndarray:
    """Return a copy in the smallest floating-point dtype that represents the values exactly."""
    with np.errstate(over="ignore"):
        copies = (values.astype(dtype) for dtype in (np.float16, np.float32))
        return next(
            (copy for copy in copies if np.array_equal(copy, values)),
            values.astype(np.float64),
        )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Return a copy in the smallest signed integer dtype that represents the values exactly."""
    copies = (values.astype(dtype) for dtype in (np.int8, np.int16, np.int32, np.int64))
    return next(copy for copy in copies if np.array_equal(copy, values))


def _encode_ids(seen_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``ids``. Return ``seen_ids`` with new ids appended, and each id's index in that array."""
    local_codes, unique_ids = pd.factorize(ids)
    matches = pd.Index(unique_ids).get_indexer(seen_ids)
    global_codes = np.full(len(unique_ids), -1)
    global_codes[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    is_new = global_codes < 0
    global_codes[is_new] = len(seen_ids) + np.arange(is_new.sum())
    return np.append(seen_ids, unique_ids[is_new]), global_codes[local_codes]


def _remap_indexes(chunks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Map each index in ``chunks`` to its position in ``order``. Empties ``chunks`` in the process."""
    inverse_order = np.argsort(order).astype(np.min_scalar_type(len(order)))
    return np.concatenate([inverse_order[chunks.pop(0)] for _ in range(len(chunks))])


def _group_edges_by_node(
    nodes: np.ndarray, node_count: int, partners: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Return CSR offsets, followed by ``partners`` and ``values`` sorted by node. Sorts one node range at a time."""
    chunk_offsets = range(0, len(nodes), _EDGES_PER_RUN)
    starts = np.zeros(node_count + 1, np.int64)
    for offset in chunk_offsets:
        np.add.at(starts[1:], nodes[offset : offset + _EDGES_PER_RUN], 1)
    starts = starts.cumsum()
    columns = (partners, *values)
    sorted_columns = [np.empty_like(column) for column in columns]
    for start, end in pairwise(
        np.union1d(np.searchsorted(starts, chunk_offsets), node_count).tolist()
    ):
        edge_idx = np.flatnonzero((nodes >= start) & (nodes < end))
        edge_idx = edge_idx[
            np.argsort(nodes[edge_idx].astype(np.int64) << 32 | partners[edge_idx])
        ]
        for target, column in zip(sorted_columns, columns):
            target[starts[start] : starts[end]] = column[edge_idx]
    return [starts, *sorted_columns]


def _unpack_adjacency(packed: pa.Table, is_own: bool) -> _Adjacency:
    is_own_flags = packed["is_own"].to_pylist()
    if not is_own_flags:
        return _Adjacency(
            *(
                np.zeros(0, dtype)
                for dtype in (*_INDEX_ARRAYS.values(), int, int, float)
            )
        )
    row_idx = is_own_flags.index(is_own)
    index_arrays = _decode_arrays(packed, row_idx, _INDEX_ARRAYS)
    item_sizes = {
        name: packed[name][row_idx].as_buffer().size // index_arrays["starts"][-1]
        for name in _EDGE_ARRAYS
    }
    dtypes = {
        name: np.dtype(f"{kind}{item_sizes[name]}").type
        for name, kind in _EDGE_ARRAYS.items()
    }
    return _Adjacency(**index_arrays, **_decode_arrays(packed, row_idx, dtypes))


def _run_half_step(
    objective: Objective,
    blocks: int,
    sends: bool,
    reports: bool,
    key: tuple,
    packed: pa.Table,
    inbox: pa.Table,
) -> pa.Table:
    rank = objective.rank
    block_id = key[0].as_py()
    senders = inbox["sender"].to_numpy()
    own_adj = _unpack_adjacency(packed, is_own=True)
    other_adj = _unpack_adjacency(packed, is_own=False)
    messages = [
        _decode_arrays(inbox, row_idx, _MESSAGE_ARRAYS)
        for row_idx in np.argsort(senders).tolist()
    ]
    requested_ids = np.concatenate(
        [np.zeros(0, np.int64), *(message["ids"] for message in messages)]
    )
    ids = np.union1d(own_adj.ids, requested_ids) if requested_ids.size else own_adj.ids
    if messages:
        other_vectors = [
            message["vectors"] for message in messages if message["vectors"].size
        ]
        # In the first iteration the right side has not requested any vectors yet, and needs only the initial ones.
        other_vectors = other_vectors or [
            initialize_vectors(other_adj.ids, rank, objective.seed)
        ]
        row_counts, vectors = _solve_block(
            objective, ids, own_adj, other_vectors, messages
        )
    else:
        vectors = initialize_vectors(ids, rank, objective.seed)

    outbox = []
    if sends:
        reply_sizes = np.bincount(
            np.sort(senders), [len(message["ids"]) for message in messages], blocks
        ).astype(int)
        own_vectors = (
            vectors[np.searchsorted(ids, own_adj.ids)]
            if requested_ids.size
            else vectors
        )
        payload = _build_solve_requests(objective, blocks, other_adj, own_vectors)
        payload["vectors"] = vectors[np.searchsorted(ids, requested_ids)], reply_sizes
        if objective.implicit:
            payload["gram"] = np.tile(
                (vectors.T @ vectors)[np.triu_indices(rank)], (blocks, 1)
            ), np.ones(blocks, int)
        outbox.append(_build_messages(block_id, np.arange(blocks), payload))
    if reports:
        results = {"ids": ids, "sums": row_counts, "vectors": vectors}
        sizes = np.array([len(ids)])
        outbox.append(
            _build_messages(
                block_id,
                np.array([_RESULT]),
                {name: (arr, sizes) for name, arr in results.items()},
            )
        )
    return pa.concat_tables(outbox)


def _build_solve_requests(
    objective: Objective, blocks: int, edges: _Adjacency, vectors: np.ndarray
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Build the payload for the other side's blocks: each node's partial sums, or its edge list if that is smaller.

    Each listed edge holds its count, total and neighbour vector. A list size of zero means the node has sums instead.
    """
    rank = objective.rank
    degrees = np.diff(edges.starts)
    use_edge_list = degrees * (rank + 2) < _equation_sum_count(rank)
    sums = _normal_equation_sums(
        objective, edges, ~use_edge_list, _pad_vectors([vectors], rank)
    )
    list_sizes = (degrees * use_edge_list).astype(np.int32)
    edge_mask = np.repeat(use_edge_list, degrees)
    raw_edges = np.pad(vectors, ((0, 0), (2, 0))).take(
        edges.partners[edge_mask], axis=0
    )
    raw_edges[:, 0], raw_edges[:, 1] = edges.counts[edge_mask], edges.totals[edge_mask]

    def count_per_block(sizes: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(edges.homes, sizes, blocks).astype(int)

    return {
        "ids": (edges.ids, count_per_block()),
        "list_sizes": (list_sizes, count_per_block()),
        "listed": (raw_edges, count_per_block(list_sizes)),
        "sums": (sums, count_per_block(~use_edge_list)),
    }


def _solve_block(
    objective: Objective,
    ids: np.ndarray,
    edges: _Adjacency,
    other_vectors: Sequence[np.ndarray],
    messages: list[dict],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the row count and vector for each of ``ids`` from the block's local edges and incoming solve requests."""
    rank = objective.rank
    width = _equation_sum_count(objective.rank)
    row_counts = np.empty(len(ids))
    vectors = np.empty((len(ids), rank))
    shared_gram = sum(message["gram"] for message in messages if message["gram"].size)
    own_idx = np.searchsorted(ids, edges.ids)
    other_vectors = _pad_vectors(other_vectors, rank)
    accumulators = [
        _make_sum_accumulator(objective, ids, message)
        for message in messages
        if message["ids"].size
    ]
    for chunk_start in range(0, len(ids), _NODES_PER_STRIP):
        chunk_end = min(chunk_start + _NODES_PER_STRIP, len(ids))
        sums = np.zeros((chunk_end - chunk_start, width))
        start, end = np.searchsorted(own_idx, [chunk_start, chunk_end])
        sums[own_idx[start:end] - chunk_start] = _normal_equation_sums(
            objective, edges, slice(start, end), other_vectors
        )
        for accumulate in accumulators:
            accumulate(sums, chunk_start, chunk_end)
        counts = sums[:, 0]
        moments = sums[:, 1 : 1 + rank]
        gram_triu = sums[:, 1 + rank :]
        row_counts[chunk_start:chunk_end] = counts
        vectors[chunk_start:chunk_end] = solve_ridge(
            gram_triu + shared_gram, moments, objective.ridge * counts
        )
    return row_counts, vectors


def _make_sum_accumulator(
    objective: Objective, ids: np.ndarray, message: dict
) -> Callable[[np.ndarray, int, int], None]:
    """Return a function that adds the contribution of ``message`` to the sums for a range of ``ids``, in place."""
    rank = objective.rank
    sizes = message["list_sizes"]
    node_idx = np.searchsorted(ids, message["ids"])
    sum_nodes = node_idx[sizes == 0]
    list_nodes = node_idx[sizes > 0]
    starts = np.append(0, sizes[sizes > 0].cumsum())
    partial_sums = message["sums"].reshape(-1, _equation_sum_count(rank))
    raw_edges = message["listed"].reshape(-1, rank + 2)

    def accumulate(sums: np.ndarray, chunk_start: int, chunk_end: int) -> None:
        start, end = np.searchsorted(sum_nodes, [chunk_start, chunk_end])
        sums[sum_nodes[start:end] - chunk_start] += partial_sums[start:end]
        start, end = np.searchsorted(list_nodes, [chunk_start, chunk_end])
        if start < end:
            nodes = list_nodes[start:end] - chunk_start
            rows = raw_edges[starts[start] : starts[end]]
            local_starts = starts[start : end + 1] - starts[start]
            partners = np.arange(len(rows))
            edges = _Adjacency(
                nodes,
                np.zeros_like(nodes),
                local_starts,
                partners,
                *rows[:, :2].T.copy(),
            )
            sums[nodes] += _normal_equation_sums(
                objective, edges, slice(None), _pad_vectors([rows[:, 2:]], rank)
            )

    return accumulate


def _equation_sum_count(rank: int) -> int:
    return (rank + 1) * (rank + 2) // 2


def _pad_vectors(chunks: Sequence[np.ndarray], rank: int) -> np.ndarray:
    """Concatenate vector chunks, adding a spare first column and a final row of zeros for missing neighbours."""
    padded = np.zeros((sum(chunk.size for chunk in chunks) // rank + 1, rank + 1))
    np.concatenate([chunk.reshape(-1, rank) for chunk in chunks], out=padded[:-1, 1:])
    return padded


def _normal_equation_sums(
    objective: Objective,
    edges: _Adjacency,
    selection: slice | np.ndarray,
    padded_vectors: np.ndarray,
) -> np.ndarray:
    """Compute each selected node's row count, moments and Gram upper triangle from its neighbours' vectors."""
    width = objective.rank + 1
    sums = np.zeros((len(edges.ids[selection]), _equation_sum_count(objective.rank)))
    triu_idx = np.ravel_multi_index(np.triu_indices(width), (width, width))
    buffers = np.empty((2, _EDGES_PER_STRIP, width))
    for nodes, edge_idx, is_edge in _batch_nodes_by_degree(edges.starts, selection):
        counts, totals = (
            arr.take(edge_idx, mode="clip").astype(np.float64)
            for arr in (edges.counts, edges.totals)
        )
        weights, targets = (
            (totals, totals + counts) if objective.implicit else (counts, totals)
        )
        neighbour_vectors, weighted = buffers[:, : edge_idx.size]
        neighbour_idx = np.where(
            is_edge,
            edges.partners.take(edge_idx, mode="clip"),
            np.intp(len(padded_vectors) - 1),
        )
        weighted[:] = padded_vectors.take(
            neighbour_idx.ravel(), axis=0, out=neighbour_vectors, mode="clip"
        )
        scaled_idx = np.flatnonzero(is_edge & (weights != 1))
        weighted[scaled_idx] = (
            neighbour_vectors.take(scaled_idx, axis=0)
            * weights.take(scaled_idx)[:, None]
        )
        # Put the targets in the spare column so that the first row of the product holds the moments.
        weighted[:, 0] = targets.ravel()
        products = weighted.reshape(
            *edge_idx.shape, width
        ).mT @ neighbour_vectors.reshape(*edge_idx.shape, width)
        products[:, 0, 0] = (counts * is_edge).sum(axis=1)
        sums[nodes] += products.reshape(len(nodes), -1).take(triu_idx, axis=1)
    return sums


def _batch_nodes_by_degree(
    starts: np.ndarray, selection: slice | np.ndarray = slice(None)
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-degree nodes, each with a padded matrix of edge indices and a mask of valid entries.

    Rows are padded by less than 25% to limit the number of distinct lengths. Long rows span multiple batches.
    Node indices are relative to ``selection``.
    """
    starts, ends = starts[:-1][selection], starts[1:][selection]
    degrees = ends - starts
    alignments = 1 << np.maximum(np.frexp(degrees)[1] - 3, 0)
    padded_lengths = degrees + -degrees % alignments
    length_order = np.argsort(padded_lengths, kind="stable")
    unique_lengths, group_starts = np.unique(
        padded_lengths[length_order], return_index=True
    )
    for length, group in zip(
        unique_lengths.tolist(), np.split(length_order, group_starts[1:])
    ):
        batch_size = min(max(1, _EDGES_PER_STRIP // length), _NODES_PER_STRIP)
        for node_start in range(0, len(group), batch_size):
            nodes = group[node_start : node_start + batch_size]
            for edge_start in range(0, length, _EDGES_PER_STRIP):
                offsets = np.arange(
                    edge_start, min(edge_start + _EDGES_PER_STRIP, length)
                )
                yield nodes, starts[nodes, None] + offsets, offsets < degrees[
                    nodes, None
                ]


def _decode_arrays(
    rows: pa.Table | pa.RecordBatch, row_idx: int, dtypes: dict[str, type]
) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(rows[name][row_idx].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    }


def _to_binary_array(values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy Arrow binary array in which element ``i`` holds the next ``sizes[i]`` rows."""
    offsets = np.append(0, np.cumsum(sizes)) * (values.nbytes // max(len(values), 1))
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _build_messages(
    sender: int,
    destinations: np.ndarray,
    payload: dict[str, tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Build a message per destination with data. ``payload`` maps each field to ``(array, rows per destination)``."""
    has_data = sum(sizes for _, sizes in payload.values()) > 0
    columns = {
        "block": destinations[has_data].astype(np.int32),
        "sender": np.full(has_data.sum(), sender, np.int32),
    }
    for name in _MESSAGE_ARRAYS:
        values, sizes = payload.get(name, (np.zeros(0), np.zeros(len(has_data), int)))
        columns[name] = _to_binary_array(values, sizes[has_data])
    return pa.table(columns)


def _solve_left_vectors(
    objective: Objective, blocks: int, key: tuple, packed: pa.Table, inbox: pa.Table
) -> pa.Table:
    results = _run_half_step(objective, blocks, False, True, key, packed, inbox)
    return pa.table(_vector_columns(objective.rank, results, 0, is_left=True))


def _decode_right_vectors(
    rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield pa.record_batch(_vector_columns(rank, batch, row_idx, is_left=False))


def _vector_columns(
    rank: int, results: pa.Table | pa.RecordBatch, row_idx: int, is_left: bool
) -> dict:
    """Decode one result message into ``_VECTOR_SCHEMA`` columns. Empty blocks send no message and produce no rows."""
    empty_arrays = {name: np.zeros(0, dtype) for name, dtype in _MESSAGE_ARRAYS.items()}
    arrays = (
        _decode_arrays(results, row_idx, _MESSAGE_ARRAYS)
        if results.num_rows
        else empty_arrays
    )
    return {
        "is_left": np.full(len(arrays["ids"]), is_left),
        "id": arrays["ids"],
        "row_count": arrays["sums"].astype(np.int64),
        "vector": to_float_list_array(arrays["vectors"].reshape(-1, rank)),
    }
