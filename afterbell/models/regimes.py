"""Detection of calm and stressed regimes per country with a two-state hidden Markov model.

Spark aggregates each country to one row per date, and the model is fitted on that series. The states differ
in the variance of the country's overnight and intraday returns, not in their means, so comparing
mean returns between the regimes is not circular.
"""

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    lag,
    sqrt,
    stddev,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from afterbell.functions.stats import annualise_volatility, clip
from afterbell.operators import returns
from afterbell.operators.instruments import with_country
from afterbell.schemas import COMPONENTS

MIN_DATES = 60
# Outliers from splits and bad prints are clipped twice: per instrument as log returns, per country as z-scores.
MAX_ABS_RETURN = 0.1
MAX_ABS_Z_SCORE = 4.5
# Prior transition counts, which favour regimes that last weeks over single-day switches.
_PRIOR_TRANSITIONS = np.array([[50.0, 1.0], [1.0, 50.0]])
# Initial variances of the two states, relative to the variance of the whole series.
_INITIAL_VARIANCES = (0.7, 2.0)
_MAX_ITERATIONS = 100


def _cumulative_matrix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of the matrices, each up to a positive scale factor."""
    offset = 1
    while offset < len(matrices):
        matrices = np.concatenate(
            [matrices[:offset], matrices[:-offset] @ matrices[offset:]]
        )
        matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        offset *= 2
    return matrices


def _forward_backward(
    squared_scores: np.ndarray, variances: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the posterior probability of each (previous, current) state pair per date, and the log likelihood."""
    log_density = -0.5 * (
        np.log(variances).sum(axis=1) + squared_scores @ (1 / variances).T
    )
    max_log_density = log_density.max(axis=1, keepdims=True)
    # step_weights[t, i, j] is the scaled likelihood of moving from state i to state j and emitting observation t.
    step_weights = transitions * np.exp(log_density - max_log_density)[:, None, :]
    forward = _cumulative_matrix_products(step_weights).sum(axis=1)
    forward /= forward.sum(axis=1, keepdims=True)
    backward = _cumulative_matrix_products(step_weights[::-1].transpose(0, 2, 1)).sum(
        axis=1
    )[::-1]
    forward_joint = np.vstack([[0.5, 0.5], forward[:-1]])[:, :, None] * step_weights
    joint = forward_joint * np.vstack([backward[1:], [1.0, 1.0]])[:, None, :]
    return (
        joint / joint.sum(axis=(1, 2), keepdims=True),
        np.log(forward_joint.sum(axis=(1, 2))).sum() + max_log_density.sum(),
    )


def estimate_stress_probabilities(z_scores: np.ndarray) -> np.ndarray:
    """Estimate the probability of the stressed state on each date by Baum-Welch on rows of standardised returns.

    Returns all zeros unless two states fit the series better than one, by the Bayesian information criterion.
    """
    squared_scores = np.minimum(z_scores**2, MAX_ABS_Z_SCORE**2) + 1e-6
    overall_variance = squared_scores.mean(axis=0)
    variances = np.outer(_INITIAL_VARIANCES, overall_variance)
    transition_counts = _PRIOR_TRANSITIONS
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        prev_log_likelihood = log_likelihood
        pair_probs, log_likelihood = _forward_backward(
            squared_scores,
            variances,
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
        )
        state_probs = pair_probs.sum(axis=1)
        if abs(log_likelihood - prev_log_likelihood) < 1e-3:
            break
        transition_counts = pair_probs.sum(axis=0) + _PRIOR_TRANSITIONS
        # Add one average pseudo-observation per state so that neither variance collapses onto a few flat days.
        variances = (state_probs.T @ squared_scores + overall_variance) / (
            state_probs.sum(axis=0)[:, None] + 1
        )
    else:
        warnings.warn(
            f"the regimes were still changing after {_MAX_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )

    null_log_likelihood = (
        -0.5 * len(squared_scores) * (np.log(overall_variance) + 1).sum()
    )
    extra_parameters = squared_scores.shape[1] + 2
    if log_likelihood - null_log_likelihood < 0.5 * extra_parameters * np.log(
        len(squared_scores)
    ):
        return np.zeros(len(squared_scores))
    return state_probs[:, np.log(variances).sum(axis=1).argmax()]


def _add_stress_probability(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("trade_date")
    z_scores = series[[f"{component}_surprise" for component in COMPONENTS]].to_numpy()
    return series.assign(
        stress_probability=(
            estimate_stress_probabilities(z_scores)
            if len(series) >= MIN_DATES
            else np.nan
        )
    )


def _surprise(component: str) -> Column:
    """Return the z-score of the country's mean return, allowing for higher variance on dates with few tickers."""
    country_window = Window.partitionBy("country")
    dof = col("ticker_count") - 1
    idiosyncratic_var = zeroifnull(
        try_divide(
            F.sum(col(f"{component}_spread") * dof).over(country_window),
            F.sum(dof).over(country_window),
        )
    )
    total_var = var_pop(component).over(country_window)
    common_var = greatest(
        total_var
        - idiosyncratic_var * avg(1 / col("ticker_count")).over(country_window),
        total_var / 10,
    )
    return zeroifnull(
        try_divide(
            col(component) - avg(component).over(country_window),
            sqrt(common_var + idiosyncratic_var / col("ticker_count")),
        )
    )


def detect_daily_regimes(daily_returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the equal-weighted log returns, `regime` and `spell_no` for each country and date.

    Countries with fewer than `MIN_DATES` dates get the regime 'unknown'.
    """
    clipped_returns = {
        component: clip(f"log_{component}", -MAX_ABS_RETURN, MAX_ABS_RETURN)
        for component in COMPONENTS
    }
    series = (
        with_country(daily_returns, instruments)
        .groupBy("country", "trade_date")
        .agg(
            count("*").alias("ticker_count"),
            *(
                avg(log_return).alias(component)
                for component, log_return in clipped_returns.items()
            ),
            *(
                var_samp(log_return).alias(f"{component}_spread")
                for component, log_return in clipped_returns.items()
            ),
        )
        .select(
            "country",
            "trade_date",
            *COMPONENTS,
            *(_surprise(c).alias(f"{c}_surprise") for c in COMPONENTS),
        )
    )
    scored = series.groupBy("country").applyInPandas(
        _add_stress_probability, f"{series.schema.toDDL()}, stress_probability double"
    )
    stress_prob = col("stress_probability")
    regime = col("regime")
    is_spell_start = ~regime.eqNullSafe(
        lag(regime).over(returns.date_ordered_window(["country"]))
    )
    return (
        scored.withColumn(
            "regime",
            when(stress_prob > 0.5, "stressed")
            .when(stress_prob <= 0.5, "calm")
            .otherwise("unknown"),
        )
        .withColumn("is_new", is_spell_start)
        .withColumn(
            "spell_no", count_if("is_new").over(returns.cumulative_window(["country"]))
        )
        .select("country", "trade_date", *COMPONENTS, stress_prob, regime, "spell_no")
    )


def _regime_metrics() -> list[Column]:
    advantage = col("overnight") - col("intraday")
    return [
        annualise_volatility(stddev(col("intraday") + col("overnight"))).alias(
            "annual_vol"
        ),
        *(exp(avg(component)).alias(f"mean_{component}") for component in COMPONENTS),
        avg(advantage).alias("overnight_advantage"),
        try_divide(avg(advantage) * sqrt(count("*")), stddev(advantage)).alias(
            "advantage_t_stat"
        ),
    ]


def compare_regimes(regimes: DataFrame) -> DataFrame:
    """Compute day and spell counts, volatility, geometric mean ratios and overnight advantage per country and regime."""
    return regimes.groupBy("country", "regime").agg(
        count("*").alias("day_count"),
        count_distinct("spell_no").alias("spell_count"),
        *_regime_metrics(),
    )


def summarise_regime_spells(regimes: DataFrame) -> DataFrame:
    """Compute the date range and regime metrics of each spell (a run of consecutive dates in one regime)."""
    return regimes.groupBy("country", "spell_no", "regime").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        count("*").alias("day_count"),
        *_regime_metrics(),
    )
