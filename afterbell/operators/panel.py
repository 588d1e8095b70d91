"""Distributed linear algebra on a matrix X with one row per ticker and one column per date.

The number of tickers is unbounded, so rows stay on the executors. Dates are bounded by the calendar, so problems
are reduced to matrix-vector products with the date-by-date Gram matrix X^T X. That matrix is never materialized:
each product scans the stored rows once and collects only a date-indexed vector to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    struct,
    unix_date,
)

from afterbell.sources.scratch import snapshot

type Multiply = Callable[[np.ndarray], np.ndarray]

_CELLS_PER_BLOCK = 1 << 21


def _gram_product(
    rows_df: DataFrame, days: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Compute X^T (X @ vector) from sparse rows of `days` and `values` by summing per-partition products."""
    block_rows = max(1, _CELLS_PER_BLOCK // len(days))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(days))
        for block in (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        ):
            row_idx = np.repeat(
                np.arange(len(block)), block["days"].value_lengths().to_numpy()
            )
            col_idx = np.searchsorted(days, block["days"].flatten().to_numpy())
            values = block["values"].flatten().to_numpy()
            total += np.bincount(
                col_idx,
                values * np.bincount(row_idx, values * vector[col_idx])[row_idx],
                len(days),
            )
        yield pa.record_batch({"day": days, "part": total})

    totals_df = (
        rows_df.mapInArrow(multiply_partition, "day int, part double")
        .groupBy("day")
        .agg(F.sum("part").alias("total"))
    )
    return totals_df.toArrow().sort_by("day")["total"].to_numpy()


class Panel:
    """A sparse matrix built from rows of `ticker`, `trade_date` and `value`, unique per ticker and date."""

    def __init__(self, cells_df: DataFrame):
        self._spark = cells_df.sparkSession
        entries = collect_list(struct(unix_date("trade_date").alias("day"), "value"))
        self._rows = snapshot(
            cells_df.groupBy("ticker").agg(
                entries.alias("entries"), avg("value").alias("mean")
            )
        )
        self._cells = self._rows.select("ticker", "mean", inline("entries"))
        date_stats = (
            self._cells.groupBy("day")
            .agg(
                count("*").alias("count"),
                F.sum(col("value") - col("mean")).alias("deviation"),
            )
            .toArrow()
            .sort_by("day")
        )
        # Per date: days since the epoch, ticker count, and the sum of deviations from each ticker's mean.
        self.days, self.counts, self.deviations = (
            column.to_numpy() for column in date_stats.columns
        )

    def per_date(self, **vectors: np.ndarray) -> DataFrame:
        """Convert date-indexed vectors to a DataFrame keyed by `day`."""
        return self._spark.createDataFrame(pa.table({"day": self.days, **vectors}))

    def with_per_date(self, **vectors: np.ndarray) -> DataFrame:
        """Join the date-indexed vectors to every `ticker` and `value` row on `day`."""
        return self._cells.join(broadcast(self.per_date(**vectors)), "day")

    def gram(self, values: Column | None = None) -> Multiply:
        """Return a function that multiplies a vector by X^T X. `values` overrides each ticker's `entries.value`."""
        values = col("entries.value") if values is None else values
        rows_df = self._rows.select(
            col("entries.day").alias("days"), values.alias("values")
        )
        return lambda vector: _gram_product(rows_df, self.days, vector)


def leading_eigenvector(
    matvec: Multiply, size: int, tolerance: float = 1e-7
) -> np.ndarray:
    """Compute the leading eigenvector of a positive semi-definite matrix by Krylov subspace iteration."""
    basis = np.empty((0, size))
    products = np.empty((0, size))
    direction = np.random.default_rng(0).standard_normal(size)
    while True:
        direction -= basis.T @ (basis @ direction)
        direction /= np.linalg.norm(direction)
        basis = np.vstack([basis, direction])
        products = np.vstack([products, matvec(direction)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ products.T)
        coefficients = eigenvectors[:, -1]
        direction = coefficients @ products - eigenvalues[-1] * (coefficients @ basis)
        if len(basis) == size or np.linalg.norm(direction) <= tolerance * abs(
            eigenvalues[-1]
        ):
            return coefficients @ basis


def solve(
    matvec: Multiply, rhs: np.ndarray, diagonal: np.ndarray, tolerance: float = 1e-11
) -> np.ndarray:
    """Solve a consistent positive semi-definite system by preconditioned conjugate gradients.

    `diagonal` approximates the matrix diagonal and serves as a Jacobi preconditioner. The solver converges
    when every residual is within `tolerance` times its entry in `diagonal`.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction, previous_rho = np.zeros(len(rhs)), 1.0
    for _ in range(20 * len(rhs) + 1):
        scaled_residual = residual / diagonal
        if np.abs(scaled_residual).max(initial=0.0) <= tolerance:
            return solution
        rho = residual @ scaled_residual
        direction = scaled_residual + rho / previous_rho * direction
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_rho = rho
    raise ArithmeticError("conjugate gradients did not converge")
