"""Bootstrap confidence intervals and outlier-robust location estimates."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, exp, try_divide, when

from afterbell.analytics.distributions import (
    COUNTRY_GROUP_KEYS,
    materialize_country_values,
)
from afterbell.functions.stats import clip
from afterbell.operators import returns
from afterbell.operators.instruments import with_region
from afterbell.operators.selection import compute_exact_medians, join_group_state
from afterbell.sources.scratch import broadcast_if_small, checkpoint_iteration_state

MIN_OBSERVATIONS = 20
# Residuals are clipped to this many median absolute deviations.
HUBER_LIMIT = 2
HUBER_TOLERANCE = 1e-10
NUM_RESAMPLES = 8000


def _huber_step(country_values: DataFrame, state: DataFrame) -> DataFrame:
    """Take one Newton step towards the centre at which the clipped residuals sum to zero.

    The sum is piecewise linear, so a few steps reach its root exactly. A step that would leave
    the bracketing interval falls back to bisection.
    """
    centre, limit, residual_sum, low, high = map(
        col, ("centre", "limit", "pull", "low", "high")
    )
    residual = col("value") - centre
    newton_estimate = centre + try_divide(residual_sum, col("slope"))
    is_safe_step = ((newton_estimate > low) & (newton_estimate < high)) | (
        F.abs(newton_estimate - centre) <= HUBER_TOLERANCE
    )
    next_centre = (
        when(residual_sum == 0, centre)
        .when(is_safe_step, newton_estimate)
        .otherwise((low + high) / 2)
    )
    return (
        join_group_state(country_values, state, COUNTRY_GROUP_KEYS)
        .groupBy(*state.columns)
        .agg(
            F.sum(clip(residual, -limit, limit)).alias("pull"),
            count_if(F.abs(residual) < limit).alias("slope"),
        )
        .withColumns(
            {
                "low": when(residual_sum > 0, centre).otherwise(low),
                "high": when(residual_sum < 0, centre).otherwise(high),
            }
        )
        .withColumns({"centre": next_centre, "moved": F.abs(next_centre - centre)})
        .select(*state.columns)
    )


def estimate_robust_ratios(
    daily_returns: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute the Huber M-estimate of the daily ratio per country and component.

    Each iteration is an aggregation over the materialised values, so it scales to countries of any size.
    """
    keys = list(COUNTRY_GROUP_KEYS)
    centre = col("centre")
    country_values = materialize_country_values(daily_returns, instruments, "log_")
    medians = compute_exact_medians(country_values, keys).where(
        col("size") >= MIN_OBSERVATIONS
    )
    medians = broadcast_if_small(medians.select(*keys, col("median").alias("centre")))
    abs_deviations = join_group_state(country_values, medians, keys).withColumn(
        "value", F.abs(col("value") - centre)
    )
    limit = HUBER_LIMIT * col("median")
    state = compute_exact_medians(abs_deviations, [*keys, "centre"]).withColumns(
        {"limit": limit, "low": centre - limit, "high": centre + limit, "moved": limit}
    )
    while True:
        state, has_unconverged = checkpoint_iteration_state(
            state, col("moved") > HUBER_TOLERANCE
        )
        if not has_unconverged:
            return state.select(
                *keys, col("size").alias("day_count"), exp(centre).alias("robust_ratio")
            )
        state = _huber_step(country_values, state)


def _bootstrap_region(daily: pd.DataFrame) -> pd.DataFrame:
    values = daily.sort_values("trade_date")["advantage"].to_numpy()
    rng = np.random.default_rng(0)
    means = [
        values[rng.integers(len(values), size=len(values))].mean()
        for _ in range(NUM_RESAMPLES)
    ]
    low, high = np.percentile(means, [2.5, 97.5])
    return daily.iloc[:1][["region_name"]].assign(
        date_count=len(values), mean_difference=values.mean(), ci_low=low, ci_high=high
    )


def compute_bootstrap_intervals(
    daily_returns: DataFrame, ticker_regions: DataFrame
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each region's mean overnight advantage.

    Returns are correlated across instruments, so whole dates are resampled. Each region is first
    aggregated to one value per date. The seed is fixed, so the intervals are reproducible.
    """
    daily = (
        with_region(daily_returns, ticker_regions)
        .groupBy("region_name", "trade_date")
        .agg(avg(returns.advantage()).alias("advantage"))
    )
    intervals = daily.groupBy("region_name").applyInPandas(
        _bootstrap_region,
        "region_name string, date_count bigint, mean_difference double, ci_low double, ci_high double",
    )
    return intervals.where(col("date_count") >= MIN_OBSERVATIONS)
