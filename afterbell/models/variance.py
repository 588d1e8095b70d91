"""GARCH(1,1) forecasts of overnight variance, fitted per ticker by maximum likelihood.

With the long-run variance fixed at the sample variance (variance targeting) and scaled to 1, the conditional
variance is h = 1 + alpha * g, where g is the beta-discounted sum of past (squared shock - 1) terms. Since g
does not depend on alpha, grid search is cheap. It also finds the best of several local optima,
which a single stock split in the history is enough to create.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

MIN_DAYS = 250
MAX_PERSISTENCE = 0.999
# Both grid axes are logarithmic: 1 - beta, and alpha as a fraction of MAX_PERSISTENCE - beta.
_LOG_DECAY_RANGE = (np.log(1 - MAX_PERSISTENCE), 0.0)
_LOG_SHARE_RANGE = (np.log(1e-4), 0.0)
_INITIAL_GRID_SIZE = 14
_REFINEMENT_GRID_SIZE = 5
_NUM_REFINEMENTS = 4


def _discounted_sums(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute g before each day and after the last one for each beta, using a recursive-doubling prefix scan."""
    sums = np.tile(np.concatenate([[0.0], shocks]), (len(betas), 1))
    offset = 1
    while offset < len(shocks):
        sums[:, offset:] += betas[:, None] ** offset * sums[:, :-offset]
        offset *= 2
    return sums


def _garch_losses(
    squared_returns: np.ndarray, alphas: np.ndarray, discounted_sums: np.ndarray
) -> np.ndarray:
    """Return twice the negative log likelihood of each alpha, given the `discounted_sums` of one beta."""
    variances = 1 + np.outer(alphas, discounted_sums[:-1])
    return (np.log(variances) + squared_returns / variances).sum(axis=1)


def fit_garch(squared_returns: np.ndarray) -> tuple[float, float, float]:
    """Return alpha, beta and the one-step-ahead variance, fitted to squared returns scaled to a mean of 1."""
    bounds = np.array([_LOG_DECAY_RANGE, _LOG_SHARE_RANGE])
    grid_bounds, grid_size = bounds, _INITIAL_GRID_SIZE
    for _ in range(_NUM_REFINEMENTS + 1):
        log_decays, log_shares = (
            np.linspace(low, high, grid_size) for low, high in grid_bounds
        )
        betas = np.minimum(1 - np.exp(log_decays), MAX_PERSISTENCE)
        alphas = (MAX_PERSISTENCE - betas)[:, None] * np.exp(log_shares) * (1 - 1e-12)
        discounted_sums = _discounted_sums(squared_returns - 1, betas)
        losses = [
            _garch_losses(squared_returns, *loss_args)
            for loss_args in zip(alphas, discounted_sums)
        ]
        row, column = np.unravel_index(np.argmin(losses), alphas.shape)
        # Narrow the next grid to the cells around the best point.
        best = np.array([log_decays[row], log_shares[column]])
        step = (grid_bounds[:, 1] - grid_bounds[:, 0]) / (grid_size - 1)
        grid_bounds = np.clip(
            np.column_stack([best - step, best + step]), bounds[:, :1], bounds[:, 1:]
        )
        grid_size = _REFINEMENT_GRID_SIZE
    return (
        alphas[row, column],
        betas[row],
        1 + alphas[row, column] * discounted_sums[row, -1],
    )


def _fit_garch_batch(histories: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [fit_garch(squared_returns) for squared_returns in histories],
        columns=["alpha", "beta", "next_variance"],
    )


def forecast_variance(daily_returns: DataFrame) -> DataFrame:
    """Return `alpha`, `beta` and `next_variance` for each ticker with at least `MIN_DAYS` days and non-zero variance."""
    log_overnight = col("log_overnight")
    squared_deviation = (
        log_overnight - avg(log_overnight).over(Window.partitionBy("ticker"))
    ) ** 2
    histories = (
        daily_returns.withColumn("square", squared_deviation)
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            avg("square").alias("variance"),
            sort_array(collect_list(struct("trade_date", "square")))["square"].alias(
                "squares"
            ),
        )
        .where((col("day_count") >= MIN_DAYS) & (col("variance") > 1e-12))
    )
    scaled_squares = transform("squares", lambda value: value / col("variance"))
    fit_udf = pandas_udf(
        _fit_garch_batch, "alpha double, beta double, next_variance double"
    )
    forecast = (col("fit.next_variance") * col("variance")).alias("next_variance")
    return histories.withColumn("fit", fit_udf(scaled_squares)).select(
        "ticker", "day_count", "fit.alpha", "fit.beta", forecast
    )
