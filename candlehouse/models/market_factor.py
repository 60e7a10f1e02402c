"""Extract the dominant common factor in daily returns: the leading singular vector of the days-by-stocks matrix A.

The number of stocks is unbounded but the number of days is not, so the iteration uses the days-by-days Gram matrix
A @ A.T. The cluster multiplies it by a narrow block of vectors in one pass over the stocks. Only these blocks, with
one row per calendar day, are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.histories import (
    compute_close_to_close_returns,
    build_dense_matrix,
)
from candlehouse.runtime import checkpoint

_RETURN_LIMIT_PCT = 10
_BLOCK_VECTORS = 32
_STOCKS_PER_CHUNK = 1_000
# Convergence threshold for the eigenvector's error bound (residual / spectral gap).
_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-11


def compute_market_factor_loadings(
    facts: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Compute each stock's factor `loading` and the explained variance ratio; both are null if total variance is 0."""
    stocks = checkpoint(_build_return_vectors(facts, min_returns))
    entries = stocks.selectExpr("inline(arrays_zip(days, cells)) AS (day, cell)")
    daily_sums = entries.groupBy("day").agg(
        F.sum("cell").alias("total"), F.expr("sum(cell * cell) AS squares")
    )
    daily_sums = daily_sums.toArrow().sort_by("day")
    days, totals, sum_squares = (
        daily_sums[name].to_numpy() for name in ("day", "total", "squares")
    )
    if not sum_squares.any():
        null_columns = ["double(NULL) AS loading", "double(NULL) AS explained_share"]
        return stocks.selectExpr("stock_id", "observations", *null_columns)

    eigenvalue, factor = compute_leading_eigenpair(
        lambda block: _multiply_gram_matrix(stocks, days, block), guess=totals
    )
    weights = np.copysign(1, totals @ factor) * factor / np.sqrt(eigenvalue)

    def project_onto_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, day_indices, matrix in _iter_dense_chunks(batches, days):
            yield chunk[["stock_id", "observations"]].assign(
                loading=matrix @ weights[day_indices]
            )

    loadings = stocks.mapInPandas(
        project_onto_factor, "stock_id bigint, observations bigint, loading double"
    )
    return loadings.withColumn(
        "explained_share", F.lit(float(eigenvalue / sum_squares.sum()))
    )


def compute_leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], guess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for the positive semi-definite operator `multiply`.

    Uses matrix-free block Krylov iteration, which needs a few calls to `multiply` where power iteration can need
    hundreds. It stops on convergence or when the Krylov subspace can no longer grow.
    """
    initial_block = np.column_stack(
        [
            guess,
            np.random.default_rng(0).standard_normal((len(guess), _BLOCK_VECTORS - 1)),
        ]
    )
    basis = np.linalg.qr(initial_block).Q
    products = latest_product = multiply(basis)
    while True:
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        top_two = eigenvectors[:, -2:]
        residuals = np.linalg.norm(
            products @ top_two - basis @ top_two * eigenvalues[-2:], axis=0
        )
        spectral_gap = eigenvalues[-1] - eigenvalues[-2:][0] - residuals[0]
        block = _orthonormalise_against(
            latest_product, basis, noise=_ROUNDING_TOLERANCE * eigenvalues[-1]
        )
        if (
            residuals[-1]
            <= max(_TOLERANCE * spectral_gap, _ROUNDING_TOLERANCE * eigenvalues[-1])
            or not block.size
        ):
            return eigenvalues[-1], basis @ eigenvectors[:, -1]
        latest_product = multiply(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, latest_product])


def _orthonormalise_against(
    vectors: np.ndarray, basis: np.ndarray, noise: float
) -> np.ndarray:
    """Return an orthonormal basis for the component of `vectors` orthogonal to `basis`."""
    singular_vectors, singular_values, _ = np.linalg.svd(
        vectors - basis @ (basis.T @ vectors), full_matrices=False
    )
    significant_vectors = singular_vectors[:, singular_values > noise]
    return np.linalg.qr(significant_vectors - basis @ (basis.T @ significant_vectors)).Q


def _build_return_vectors(facts: DataFrame, min_returns: int) -> DataFrame:
    """Return one row per stock, with its `days` and its clipped, mean-centred returns as `cells`."""
    clipped_return = F.expr(
        f"greatest(-{_RETURN_LIMIT_PCT}, least(return_pct, {_RETURN_LIMIT_PCT}))"
    )
    by_stock = (
        compute_close_to_close_returns(facts)
        .withColumn("value", clipped_return)
        .groupBy("stock_id")
    )
    series = by_stock.agg(
        F.count("*").alias("observations"),
        F.collect_list(F.struct("date_id", "value")).alias("points"),
        # Constant returns must centre to exactly zero, which floating-point error in avg() could prevent.
        F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
    )
    return series.where(F.col("observations") >= min_returns).selectExpr(
        "stock_id",
        "observations",
        "points.date_id AS days",
        "transform(points.value, value -> value - mean) AS cells",
    )


def _multiply_gram_matrix(
    stocks: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute A @ A.T @ block, with `block` rows aligned to `days`. Each task pre-aggregates before the shuffle."""
    vector_cols = [f"vector_{index}" for index in range(block.shape[1])]

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(block)
        for _, day_indices, matrix in _iter_dense_chunks(batches, days):
            product[day_indices] += matrix.T @ (matrix @ block[day_indices])
        yield pd.DataFrame(product, columns=vector_cols).assign(day=days)

    partials = stocks.mapInPandas(
        compute_partial_product,
        ", ".join([*(f"{name} double" for name in vector_cols), "day int"]),
    )
    summed = partials.groupBy("day").sum(*vector_cols).toArrow().sort_by("day")
    return summed.drop_columns("day").to_pandas().to_numpy()


def _iter_dense_chunks(
    batches: Iterator[pd.DataFrame], days: np.ndarray
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield each chunk of stocks with the indices of its dates in `days` and its dense stocks-by-days matrix."""
    for batch in batches:
        for start in range(0, len(batch), _STOCKS_PER_CHUNK):
            chunk = batch.iloc[start : start + _STOCKS_PER_CHUNK]
            chunk_days, matrix = build_dense_matrix(
                chunk["days"], chunk["cells"], fill=0.0
            )
            yield chunk, days.searchsorted(chunk_days), matrix
