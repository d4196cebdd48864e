"""Compute the leading eigenvector of `A @ A.T` for a large sparse matrix `A` without materializing the product.

This is a restarted block Krylov method. Each iteration multiplies a thin block of vectors by `A.T` and then by `A`, as
two joins with aggregates, so the work is linear in the number of entries. The matrix and all vectors remain
DataFrames, so there is no limit on the number of rows or columns. Only the dot products between basis vectors are
collected to the driver: two square matrices of dimension at most `BLOCK_VECTORS * BLOCKS_BEFORE_RESTART`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    sqrt,
    xxhash64,
)

from quoteloom.session import cached, materialize, get_parallelism

BLOCK_VECTORS = 16
BLOCKS_BEFORE_RESTART = 8
MAX_STEPS = 500
# Maximum allowed angle, in radians, between the result and the true eigenvector.
TOLERANCE = 1e-5
NOISE = 1e-11


def compute_leading_factor(
    entries: DataFrame, row: str, column: str
) -> tuple[float, DataFrame]:
    """Return the largest eigenvalue and the `loading` of each `row` in the unit eigenvector.

    `entries` is in coordinate format: the non-null keys `row` and `column`, and an `entry` value. The sign is chosen
    so that the sum of the loadings is non-negative.
    """
    matrix = entries.select(col(row).alias("row"), col(column).alias("column"), "entry")
    num_partitions = get_parallelism(entries.sparkSession)
    # Cache one copy partitioned by row and one by column, so each iteration shuffles only the vectors.
    with cached(matrix.repartition(num_partitions, "row")) as by_row, cached(
        by_row.repartition(num_partitions, "column")
    ) as by_column:
        if by_row.isEmpty():
            return 0.0, entries.select(row, lit(0.0).alias("loading"))
        state = _init_block(by_row)
        for _ in range(MAX_STEPS):
            images = _multiply(
                by_column, _multiply(by_row, state, "row", "column"), "column", "row"
            )
            state = materialize(
                state.join(images.withColumnRenamed("block", "image"), "row").select(
                    "row",
                    concat("block", "basis").alias("basis"),
                    concat("image", "images").alias("images"),
                )
            )
            ritz_values, coeffs = _compute_ritz_pairs(*_compute_gram_matrices(state))
            retained_coeffs, leading_coeffs = (
                coeffs[:, : (BLOCKS_BEFORE_RESTART - 1) * BLOCK_VECTORS],
                coeffs[:, :BLOCK_VECTORS],
            )
            residual_coeffs = np.vstack(
                [leading_coeffs, -leading_coeffs * ritz_values[:BLOCK_VECTORS]]
            )
            state = state.select(
                "row",
                _multiply_by_matrix(col("basis"), retained_coeffs).alias("basis"),
                _multiply_by_matrix(col("images"), retained_coeffs).alias("images"),
                _multiply_by_matrix(concat("images", "basis"), residual_coeffs).alias(
                    "block"
                ),
            )
            loading = col("basis")[0]
            residual_norm, loading_sum = state.agg(
                sqrt(F.sum(col("block")[0] ** 2)), F.sum(loading)
            ).first()
            eigengap = ritz_values[0] - ritz_values[1] if len(ritz_values) > 1 else 0.0
            if residual_norm <= max(TOLERANCE * eigengap, NOISE * ritz_values[0]):
                signed_loading = (loading if loading_sum >= 0 else -loading).alias(
                    "loading"
                )
                return float(ritz_values[0]), state.select(
                    col("row").alias(row), signed_loading
                )
    raise ArithmeticError(f"the leading factor did not converge in {MAX_STEPS} steps")


def _init_block(matrix: DataFrame) -> DataFrame:
    """Initialize the block with random vectors and a constant one, a good guess for positively correlated rows."""
    random_vectors = [
        xxhash64("row", lit(seed)) / 2.0**63 for seed in range(1, BLOCK_VECTORS)
    ]
    empty_array = array().cast("array<double>")
    initial_columns = {
        "basis": empty_array,
        "images": empty_array,
        "block": array(lit(1.0), *random_vectors),
    }
    return matrix.select("row").distinct().withColumns(initial_columns)


def _multiply(
    matrix: DataFrame, vectors: DataFrame, source: str, target: str
) -> DataFrame:
    """Multiply the matrix by the `block` of `vectors` keyed by `source`, returning a block keyed by `target`."""
    sum_exprs = ", ".join(
        f"sum(entry * get(block, {index}))" for index in range(BLOCK_VECTORS)
    )
    joined_df = matrix.join(
        vectors.select(source, "block").hint("shuffle_hash"), source
    )
    return joined_df.groupBy(target).agg(
        expr(f"array_compact(array({sum_exprs}))").alias("block")
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _multiply_by_matrix(vectors: Column, coeffs: np.ndarray) -> Column:
    def multiply_batch(list_array: pa.Array) -> pa.Array:
        offsets = np.arange(len(list_array) + 1, dtype=np.int32) * coeffs.shape[1]
        return pa.ListArray.from_arrays(
            offsets, (_to_matrix(list_array) @ coeffs).ravel()
        )

    return arrow_udf(multiply_batch, "array<double>")(vectors)


def _compute_gram_matrices(state: DataFrame) -> np.ndarray:
    """Return `basis.T @ basis` and `basis.T @ images`, stacked in one array."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            np.stack([_to_matrix(batch["basis"]), _to_matrix(batch["images"])])
            for batch in batches
        )
        total = np.ravel(sum((pair[0].T @ pair for pair in pairs), 0.0))
        yield pa.record_batch({"place": np.arange(len(total)), "product": total})

    partial_products = state.mapInArrow(
        compute_partial_products, "place long, product double"
    )
    sums = (
        partial_products.groupBy("place")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("place")
    )
    basis_size = round((len(sums) / 2) ** 0.5)
    return sums["product"].to_numpy().reshape(2, basis_size, basis_size)


def _compute_ritz_pairs(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Ritz values (eigenvalue estimates), largest first, and the basis coefficients of their unit vectors.

    Nearly linearly dependent directions are dropped, e.g. when the basis has more vectors than the matrix has rows.
    """
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = gram_eigvals > 1e-6
    orthonormal = (
        gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
        / norms[:, None]
    )
    ritz_values, coeffs = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    return ritz_values[::-1], orthonormal @ coeffs[:, ::-1]
