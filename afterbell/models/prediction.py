"""Predictive models trained on the years before a cut-off and evaluated on the remaining years."""

from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    first,
    lag,
    lit,
    sqrt,
    struct,
    when,
    year,
    zeroifnull,
)

from afterbell.functions.ratios import gain_flag
from afterbell.functions.stats import clip, varies
from afterbell.operators import returns
from afterbell.operators.instruments import with_region
from afterbell.schemas import BAR_KEY, COMPONENTS
from afterbell.sources.scratch import snapshot

LOOKBACK_DAYS = 20
MAX_ABS_FEATURE = 0.05
DIRECTION_FEATURES = ("last_intraday", "last_overnight", "recent_gains")
MIN_TRAINING_EXAMPLES = 100
_PROBABILITY_EPSILON = 1e-9


def build_direction_examples(daily_returns: DataFrame) -> DataFrame:
    """Build examples with `label` 1 for a flat or higher open, using only features from earlier days."""
    window = returns.date_ordered_window()
    prior_gains = col("gains_before")
    lag_features = {
        f"last_{c}": lag(clip(f"log_{c}", -MAX_ABS_FEATURE, MAX_ABS_FEATURE)).over(
            window
        )
        for c in COMPONENTS
    }
    return (
        daily_returns.withColumn("label", gain_flag("overnight"))
        .withColumns(
            {
                **lag_features,
                "gains_before": F.sum("label").over(returns.cumulative_window())
                - col("label"),
            }
        )
        .withColumn(
            "recent_gains",
            (prior_gains - lag(prior_gains, LOOKBACK_DAYS).over(window))
            / LOOKBACK_DAYS,
        )
        .filter(col("recent_gains").isNotNull())
        .select(*BAR_KEY, "label", *DIRECTION_FEATURES)
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log odds as a column expression over the features."""
    if train_df.isEmpty():
        return lit(0.0)
    features = array_to_vector(array(*DIRECTION_FEATURES)).alias("features")
    model = LogisticRegression(family="binomial", regParam=0.0, tol=1e-6).fit(
        train_df.select("label", features)
    )
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients.toArray(), DIRECTION_FEATURES)
    )
    return sum(terms, lit(model.intercept))


def predict_direction(daily_returns: DataFrame, test_from_year: int) -> DataFrame:
    """Predict the `probability` of a flat or higher open for each test day, alongside the actual `label`."""
    examples = snapshot(build_direction_examples(daily_returns))
    is_test = year("trade_date") >= test_from_year
    probability = 1 / (1 + exp(-_fit_log_odds(examples.filter(~is_test))))
    return examples.filter(is_test).select(
        *BAR_KEY,
        "label",
        clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON).alias(
            "probability"
        ),
    )


def _regression_moments() -> Column:
    """Return a struct of the means and covariances needed to fit and evaluate a two-predictor regression."""
    columns = ("night", "day", "target")
    return struct(
        count("*").alias("size"),
        (varies("night") & varies("day")).alias("varies"),
        *(avg(name).alias(name) for name in columns),
        *(
            covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )


def _with_coefficients(moments: DataFrame) -> DataFrame:
    """Solve the normal equations from the `train` moments, dropping rows with too few examples or no unique solution."""
    train = col("train")
    determinant = train.night_night * train.day_day - train.night_day**2
    is_full_rank = train.varies & (
        determinant > 1e-12 * train.night_night * train.day_day
    )
    night_slope = (
        train.day_day * train.night_target - train.night_day * train.day_target
    ) / determinant
    day_slope = (
        train.night_night * train.day_target - train.night_day * train.night_target
    ) / determinant
    return moments.filter(
        (train.size >= MIN_TRAINING_EXAMPLES) & is_full_rank
    ).withColumns(
        {
            "intercept": train.target
            - night_slope * train.night
            - day_slope * train.day,
            "night_slope": night_slope,
            "day_slope": day_slope,
        }
    )


def _test_rmse() -> Column:
    """Compute the root mean squared error of the fitted model from the `test` moments."""
    test = col("test")
    night_slope = col("night_slope")
    day_slope = col("day_slope")
    bias = (
        test.target - col("intercept") - night_slope * test.night - day_slope * test.day
    )
    residual_variance = (
        test.target_target
        + night_slope * (night_slope * test.night_night - 2 * test.night_target)
        + day_slope * (day_slope * test.day_day - 2 * test.day_target)
        + 2 * night_slope * day_slope * test.night_day
    )
    return sqrt(F.abs(residual_variance + bias**2))


def fit_intraday_regressions(
    daily_returns: DataFrame, ticker_regions: DataFrame, test_from_year: int
) -> DataFrame:
    """Fit a per-region OLS regression of the intraday log return on the preceding overnight and intraday log returns.

    A single aggregation computes the train and test moments, from which the coefficients and test error are derived.
    """
    examples = daily_returns.select(
        "ticker",
        when(year("trade_date") >= test_from_year, "test")
        .otherwise("train")
        .alias("period"),
        col("log_overnight").alias("night"),
        lag("log_intraday").over(returns.date_ordered_window()).alias("day"),
        col("log_intraday").alias("target"),
    ).dropna()
    moments = (
        with_region(examples, ticker_regions)
        .groupBy("region_name", "period")
        .agg(_regression_moments().alias("moments"))
        .groupBy("region_name")
        .pivot("period", ["train", "test"])
        .agg(first("moments"))
    )
    return _with_coefficients(moments).select(
        "region_name",
        col("train.size").alias("train_count"),
        zeroifnull("test.size").alias("test_count"),
        "intercept",
        "night_slope",
        "day_slope",
        _test_rmse().alias("test_rmse"),
    )
