"""Per-key ridge regression, solved from sums that support map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

# A ridge penalty below this fraction of the matrix trace would be lost to rounding, leaving the system singular.
_MIN_RELATIVE_RIDGE = 1e-12


def outer_product_sums(rank: int, weight: Column) -> list[Column]:
    """Return aggregates for the upper triangle of the weighted Gram matrix of the ``vector`` column."""
    vector, weight = col("vector"), weight.cast("double")
    return [
        F.sum(weight * vector[row] * vector[column])
        for row in range(rank)
        for column in range(row, rank)
    ]


def solve_per_key(
    observations: DataFrame,
    rank: int,
    ridge_per_row: float,
    shared_gram: Sequence[float] | None = None,
) -> DataFrame:
    """Solve ``(sum(weight * v * v') + shared_gram + ridge * rows * I) x = sum(target * v)`` for each ``id``.

    ``observations`` has columns ``(id, row_count, weight, target, vector)`` and may be pre-aggregated
    over rows with the same vector. Returns ``(id, row_count, vector)``. With unit weights, ``x``
    minimises the squared error of ``x . v`` against the targets. Each key is aggregated to a single
    row before solving, regardless of its row count.
    """
    target = col("target").cast("double")
    equations = observations.groupBy("id").agg(
        F.sum("row_count").alias("row_count"),
        array(*outer_product_sums(rank, col("weight"))).alias("gram"),
        array(*(F.sum(target * col("vector")[index]) for index in range(rank))).alias(
            "moments"
        ),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = batch["moments"].flatten().to_numpy().reshape(-1, rank)
            gram_triu = batch["gram"].flatten().to_numpy().reshape(
                len(moments), -1
            ) + np.asarray(shared_gram or 0.0)
            solutions = solve_ridge(
                gram_triu, moments, ridge_per_row * batch["row_count"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "row_count": batch["row_count"],
                    "vector": to_float_list_array(solutions),
                }
            )

    return equations.mapInArrow(
        solve_batches, "id bigint, row_count bigint, vector array<float>"
    )


def solve_ridge(
    gram_triu: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve one symmetric ridge system per row in double precision, given the upper triangle of its Gram matrix."""
    rank = moments.shape[1]
    rows, columns = np.triu_indices(rank)
    coefficients = gram_triu.T.astype(np.float64, order="C")
    on_diagonal = rows == columns
    coefficients[on_diagonal] += np.maximum(
        penalties, _MIN_RELATIVE_RIDGE * coefficients[on_diagonal].sum(axis=0)
    )
    with np.errstate(all="ignore"):
        solutions, is_definite = _solve_by_elimination(coefficients, moments)
    if not is_definite.all():
        matrices = np.empty((np.count_nonzero(~is_definite), rank, rank))
        matrices[:, rows, columns] = matrices[:, columns, rows] = coefficients.T[
            ~is_definite
        ]
        solutions[~is_definite] = np.linalg.solve(
            matrices, moments[~is_definite, :, None]
        )[:, :, 0]
    return solutions


def _solve_by_elimination(
    coefficients: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve all systems by vectorised Gaussian elimination, which is faster than a library call per small system.

    Without pivoting, only positive definite systems are solved reliably, so a mask of those is also returned.
    """
    rank = moments.shape[1]
    upper = np.split(coefficients.copy(), np.cumsum(np.arange(rank, 1, -1)))
    rhs = moments.T.astype(np.float64, order="C")
    for index, row in enumerate(upper):
        factors = row[1:] / row[0]
        for offset, factor in enumerate(factors, start=1):
            upper[index + offset] -= factor * row[offset:]
        rhs[index + 1 :] -= factors * rhs[index]
    for index, row in reversed(list(enumerate(upper))):
        rhs[index] = (rhs[index] - (row[1:] * rhs[index + 1 :]).sum(axis=0)) / row[0]
    return rhs.T, np.all([row[0] > 0 for row in upper], axis=0)


def to_single_precision(values: np.ndarray) -> np.ndarray:
    """Cast to float32, the storage type for vectors and scores. Raise ``OverflowError`` on non-finite results."""
    with np.errstate(over="ignore"):
        rounded = values.astype(np.float32)
    if not np.isfinite(rounded).all():
        raise OverflowError(
            "a vector or score is too large for a float; look for an absurdly large rating"
        )
    return rounded


def to_float_list_array(vectors: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow ``array<float>`` column."""
    offsets = np.arange(0, vectors.size + 1, vectors.shape[1])
    return pa.ListArray.from_arrays(offsets, to_single_precision(vectors).ravel())
