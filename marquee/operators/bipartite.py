"""Iterative computation between the two sides of a bipartite graph, such as many users and fewer movies.

If the smaller side can be broadcast, the edges are partitioned once by their node on the larger side
and never reshuffled. Skew cannot overload a task, because a node has at most one edge to each node of
the smaller side. Otherwise, every iteration uses a shuffle join that splits hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from marquee.operators.joins import NARROW_ROW_BYTES, fits_broadcast, lookup
from marquee.operators.sizing import task_count
from marquee.workspace import cached

EDGES_PER_TASK = 8_000_000
_MIN_EDGES_PER_TASK = 50_000

# Iterations between checkpoints. Bounds both the plan depth and the recomputation after losing an executor.
CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class BipartiteGraph:
    """Distinct ``edges`` between the nodes in the columns ``large`` and ``small``."""

    edges: DataFrame
    large: str
    small: str
    large_bytes: int
    """Upper bound on the size of a table with one value per node of the larger side."""
    small_bytes: int
    is_grouped: bool = False

    def with_small_values(self, values: DataFrame) -> DataFrame:
        """Join per-node ``values`` to the edges on the smaller side's key."""
        return lookup(self.edges, values, self.small, self.small_bytes)

    def with_large_values(self, values: DataFrame) -> DataFrame:
        """Join ``values`` on the larger side's key. Values aggregated from grouped edges are already co-partitioned."""
        if self.is_grouped:
            return self.edges.join(values.hint("shuffle_hash"), self.large)
        return lookup(self.edges, values, self.large, self.large_bytes)


@contextmanager
def bipartite_graph(
    rows: DataFrame, large: str, small: str
) -> Iterator[BipartiteGraph]:
    """Build a graph from ``rows`` and cache it within the context, for iterating with a few values per node.

    Rows with the same node pair are merged into one edge, with their count as ``weight`` and other columns summed.
    """
    spark = rows.sparkSession
    small_count, row_count = (
        rows.groupBy(small).count().agg(count("*"), zeroifnull(F.sum("count"))).first()
    )
    sums = (
        F.sum(name).alias(name) for name in rows.columns if name not in (large, small)
    )
    edges = rows.groupBy(large, small).agg(count("*").alias("weight"), *sums)
    graph = BipartiteGraph(
        edges,
        large,
        small,
        row_count * NARROW_ROW_BYTES,
        small_count * NARROW_ROW_BYTES,
    )
    if fits_broadcast(spark, graph.small_bytes):
        num_partitions = task_count(
            spark, row_count, _MIN_EDGES_PER_TASK, EDGES_PER_TASK
        )
        graph = replace(
            graph, edges=edges.repartition(num_partitions, large), is_grouped=True
        )
    with cached(graph.edges):
        # Populate the cache now, because the planner only uses its partitioning once it is materialised.
        graph.edges.write.format("noop").mode("append").save()
        yield graph


def is_checkpoint_due(iteration: int, total_iterations: int) -> bool:
    """Return whether to checkpoint after ``iteration``. The final iteration is always checkpointed."""
    return (total_iterations - iteration) % CHECKPOINT_INTERVAL == 0
