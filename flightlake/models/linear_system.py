"""Solve a model's normal equations, given as DataFrames."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.sources.scratch import cached

_TOLERANCE = 1e-11
_MAX_STEPS = 2000

# Search directions per iteration. Scanning the matrix costs far more than the arithmetic.
_BLOCK_SIZE = 16


def solve(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the `solution` for each `unknown` using Jacobi-preconditioned block conjugate gradient.

    `matrix` has one row (`unknown`, `other`, `weight`) per non-zero entry of a symmetric positive
    definite matrix, and `targets` has one row (`unknown`, `target`) per unknown. The matrix stays
    cached on the executors, and each iteration is one aggregation over it. The driver holds only a
    fixed number of vectors, each the size of the fitted model.
    """
    spark = matrix.sparkSession
    diagonal_df = matrix.filter("unknown = other").select("unknown", "weight")
    unknowns = targets.join(diagonal_df, "unknown").toArrow().sort_by("unknown")
    names = unknowns["unknown"]
    diagonal = unknowns["weight"].to_numpy()
    index_df = spark.createDataFrame(
        pa.table([names, np.arange(len(names))], ["name", "place"])
    )
    entries = (
        matrix.join(index_df.toDF("unknown", "row"), "unknown")
        .join(index_df.toDF("other", "column"), "other")
        .select("row", "column", "weight")
        .repartition("row")
    )

    with cached(entries):
        solution = _block_conjugate_gradient(
            partial(_multiply, entries), diagonal, unknowns["target"].to_numpy()
        )
    return spark.createDataFrame(pa.table({"unknown": names, "solution": solution}))


def _block_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Split the target round-robin into right-hand sides and solve along shared search directions."""
    sqrt_diagonal = np.sqrt(diagonal)[:, None]
    split_mask = np.eye(_BLOCK_SIZE)[np.arange(len(target)) % _BLOCK_SIZE]
    solution = np.zeros(len(target))
    residuals = split_mask * target[:, None] / sqrt_diagonal
    residual_threshold = _TOLERANCE * np.linalg.norm(residuals)
    candidate_directions = residuals
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(residuals.sum(axis=1)) <= residual_threshold:
            return solution / sqrt_diagonal.ravel()
        directions = _orthonormal_basis(candidate_directions)
        products = multiply(directions / sqrt_diagonal) / sqrt_diagonal
        curvature = directions.T @ products
        step_sizes = np.linalg.solve(curvature, directions.T @ residuals)
        solution = solution + directions @ step_sizes.sum(axis=1)
        residuals = residuals - products @ step_sizes
        candidate_directions = residuals - directions @ np.linalg.solve(
            curvature, products.T @ residuals
        )
    raise RuntimeError(f"the equations did not settle in {_MAX_STEPS} steps")


def _orthonormal_basis(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping numerically dependent directions."""
    basis, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return basis[:, singular_values > 1e-13 * singular_values[0]]


def _multiply(entries: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the matrix by each column of `vectors`, which Spark broadcasts if small enough."""
    columns = {f"vector_{i}": vector for i, vector in enumerate(vectors.T)}
    vector_table = pa.table({"column": np.arange(len(vectors))} | columns)
    sums_sql = ", ".join(f"sum(weight * {name})" for name in columns)
    product_table = (
        entries.join(entries.sparkSession.createDataFrame(vector_table), "column")
        .groupBy("row")
        .agg(expr(f"array({sums_sql}) AS sums"))
        .toArrow()
        .sort_by("row")
    )
    return (
        product_table["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(vectors.shape)
    )
