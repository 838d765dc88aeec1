"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The covariance matrix is never formed. Vectors are materialized once as blocks, and each product
with the covariance takes one pass over the blocks, centring every vector before multiplying it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    forall,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from shelfprice.llm.arrays import list_array
from shelfprice.llm.eigen import jacobi_davidson
from shelfprice.llm.tasks import make_batch_udf, map_batches, map_partitions, settle

# Components below this fraction of the largest variance contain only rounding noise.
_EPSILON = 1e-11


def clean_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows with non-null, finite vectors, cast to double and zero-padded to equal length."""
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(is_finite)
    dim = valid_df.agg(F.max(size(vector_col))).first()[0] or 0
    padding = array_repeat(lit(0.0), dim - size(vector_col))
    return valid_df.withColumn(
        vector_col, concat(col(vector_col).cast("array<double>"), padding)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().unique()
    if len(lengths) > 1 or lengths.null_count:
        raise ValueError(
            "Vectors must be of one length, and not null; see usable_vectors"
        )
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), lengths[0].as_py())
    )


def _blocks(vectors_df: DataFrame) -> DataFrame:
    def serialize_block(batch: pa.RecordBatch) -> Iterator[dict]:
        matrix = _to_matrix(batch.column(0))
        yield {
            "cells": [matrix.tobytes()],
            "n": [len(matrix)],
            "size": [matrix.shape[1]],
        }

    blocks_df = map_batches(
        vectors_df, serialize_block, "cells binary, n long, size long", 1 << 19
    )
    return settle(blocks_df, "vectors")


def _sum_over_blocks(
    blocks_df: DataFrame, dim: int, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``func`` over all blocks. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (block.as_buffer() for batch in batches for block in batch["cells"])
        total = np.ravel(
            sum(
                (func(np.frombuffer(buffer).reshape(-1, dim)) for buffer in buffers),
                0.0,
            )
        )
        yield pa.record_batch({"at": np.arange(len(total)), "value": total})

    partial_sums_df = map_partitions(
        blocks_df.select("cells"), sum_partition, "at long, value double"
    )
    return (
        partial_sums_df.groupBy("at")
        .sum("value")
        .toArrow()
        .sort_by("at")
        .column(1)
        .to_numpy()
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors.

    The columns of ``components`` are unit vectors, in descending order of ``variances``.
    The mean is stored as ``origin`` plus ``offset`` to preserve precision far from zero.
    ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    vectors and the identity matrix, measured in a separate pass.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def whitened(self, df: DataFrame, vector_col: str) -> Column:
        """Whiten a column from ``clean_vectors`` into arrays with one coordinate per component."""
        origin = self.origin
        offset = self.offset
        projection = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            # Unlike matmul, einsum gives identical results for identical vectors in any batch.
            projected = np.einsum(
                "ij,jk->ik", _to_matrix(vectors) - origin - offset, projection
            )
            return list_array(
                projected.ravel(), projection.shape[1] * np.arange(len(vectors) + 1)
            )

        return make_batch_udf(df.sparkSession, whiten, "array<double>")(df[vector_col])


def fit_whitening(df: DataFrame, vector_col: str, components: int = 16) -> Whitening:
    """Fit the leading principal components of a column from ``clean_vectors``, to double precision.

    All rows are used, including duplicates, and the covariance is divided by the row count.
    Zero-variance directions cannot be whitened and are dropped, so there may be fewer components
    than requested, and none with fewer than two distinct vectors. Tied variances get an arbitrary
    orthonormal basis. Each component's largest-magnitude entry is positive. Other columns are
    ignored.
    """
    blocks_df = _blocks(df.select(vector_col))
    num_vectors, dim = blocks_df.agg(F.sum("n"), F.max("size")).fillna(0).first()
    if not dim:
        return Whitening(
            num_vectors,
            np.zeros(0),
            np.zeros(0),
            np.zeros((0, 0)),
            np.zeros(0),
            0.0,
            0.0,
        )

    def compute_mean(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_blocks(blocks_df, dim, func) / num_vectors

    origin = compute_mean(lambda block: block.sum(axis=0))
    offset = compute_mean(lambda block: (block - origin).sum(axis=0))

    def compute_centred_mean(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return compute_mean(lambda block: func(block - origin - offset))

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        return compute_centred_mean(lambda block: block.T @ (block @ vectors)).reshape(
            vectors.shape
        )

    variances, eigenvectors = jacobi_davidson(multiply_by_covariance, dim, components)
    above_tolerance = variances > _EPSILON * variances.max(initial=0)
    variances, eigenvectors = (
        variances[above_tolerance],
        eigenvectors[:, above_tolerance],
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )

    def compute_moments(block: np.ndarray) -> np.ndarray:
        whitened = block @ (eigenvectors / np.sqrt(variances))
        return np.append((block**2).sum(), whitened.T @ whitened)

    total_variance, *covariance = compute_centred_mean(compute_moments)
    error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return Whitening(
        num_vectors,
        origin,
        offset,
        eigenvectors,
        variances,
        float(total_variance),
        float(error),
    )


def exact_deviation(reference_df: DataFrame, vector_col: str) -> Column:
    """Compute the exact sum of (n * x - S)^2 over the elements of an integer vector x.

    ``reference_df`` holds n vectors that sum to S. The result is null on 64-bit overflow.
    """
    by_position = reference_df.select(
        posexplode(vector_col).alias("at", "entry")
    ).groupBy("at")
    totals = sorted(
        by_position.agg(F.sum(col("entry").cast("decimal(20)")), F.count("*")).collect()
    )
    n = totals[0][2] if totals else 1
    means = [list(divmod(int(total), n)) for _, total, _ in totals]
    means = lit(means).cast("array<array<long>>")

    def compute_scaled_deviation(x: Column, mean: Column) -> Column:
        return try_subtract(try_multiply(try_subtract(x, mean[0]), lit(n)), mean[1])

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    return aggregate(
        zip_with(vector_col, means, compute_scaled_deviation),
        lit(0).cast("long"),
        add_square,
    )
