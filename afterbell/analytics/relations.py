"""Statistical tests, regressions and correlations for overnight and intraday returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    explode,
    lead,
    least,
    ln,
    min_by,
    sequence,
    sqrt,
    stddev,
    when,
)

from afterbell.functions.stats import correlation, slope, zero_if_below
from afterbell.operators import returns
from afterbell.operators.instruments import with_country
from afterbell.schemas import COMPONENTS, TRADING_DAYS_PER_YEAR

MIN_OBSERVATIONS = 20
CRITICAL_T = 1.96
EPSILON = 1e-12
SPILLOVER_LOOKBACK_DAYS = 7


def compute_paired_t_test(daily_returns: DataFrame) -> DataFrame:
    """Run a paired t-test of overnight against intraday log returns for each ticker."""
    t_stat = col("t_stat")
    verdict = (
        when(t_stat >= CRITICAL_T, "overnight")
        .when(t_stat <= -CRITICAL_T, "intraday")
        .otherwise("unclear")
    )
    return (
        daily_returns.groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            zero_if_below(avg(returns.advantage()), EPSILON).alias("mean_difference"),
            (stddev(returns.advantage()) / sqrt(count("*"))).alias("std_error"),
        )
        .filter(col("day_count") >= MIN_OBSERVATIONS)
        .withColumn(
            "t_stat",
            when(
                col("std_error") >= EPSILON, col("mean_difference") / col("std_error")
            ),
        )
        .withColumn("verdict", verdict)
    )


def detect_change_points(
    daily_returns: DataFrame,
    min_days: int = 60,
    min_segment_days: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Find the date of the strongest mean shift in each ticker's overnight-minus-intraday log return.

    Running sums give both segment means for every candidate date in one pass. Ties go to the earliest date.
    """
    running_window = returns.cumulative_window()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_before = col("days_before")
    total_days = col("day_count")
    days_after = total_days - days_before
    metric_columns = ("mean_before", "mean_after", "strength")
    return (
        daily_returns.withColumns(
            {
                "days_before": count("*").over(running_window),
                "day_count": count("*").over(full_window),
                "sum_before": F.sum(returns.advantage()).over(running_window),
                "sum_total": F.sum(returns.advantage()).over(full_window),
                "break_date": lead("trade_date").over(returns.date_ordered_window()),
            }
        )
        .filter(
            (total_days >= min_days)
            & (days_before >= min_segment_days)
            & (days_after >= min_segment_days)
        )
        .withColumn("mean_before", col("sum_before") / days_before)
        .withColumn("mean_after", (col("sum_total") - col("sum_before")) / days_after)
        .withColumn(
            "strength",
            F.abs(col("mean_before") - col("mean_after"))
            * sqrt(days_before * days_after / total_days),
        )
        .withColumn("strongest", F.max("strength").over(full_window))
        .filter(col("strength") >= col("strongest") - EPSILON)
        .groupBy("ticker", "day_count")
        .agg(
            F.min("break_date").alias("break_date"),
            *(
                zero_if_below(min_by(name, "break_date"), EPSILON).alias(name)
                for name in metric_columns
            ),
        )
    )


def compute_benchmark_betas(daily_returns: DataFrame, benchmark: str) -> DataFrame:
    """Regress each non-benchmark ticker's log return on the benchmark's same-day log return, per component."""
    is_benchmark = col("ticker") == benchmark
    benchmark_returns = daily_returns.filter(is_benchmark).select(
        "trade_date",
        *(
            col(f"log_{component}").alias(f"market_{component}")
            for component in COMPONENTS
        ),
    )

    def fit_regression(component: str) -> list[Column]:
        beta = slope(f"log_{component}", f"market_{component}")
        alpha = avg(f"log_{component}") - beta * avg(f"market_{component}")
        return [
            count("*").alias("pair_count"),
            beta.alias("beta"),
            (TRADING_DAYS_PER_YEAR * alpha).alias("annual_alpha"),
        ]

    # Safe to broadcast: the benchmark has at most one row per date.
    pairs = daily_returns.filter(~is_benchmark).join(
        broadcast(benchmark_returns), "trade_date"
    )
    return returns.aggregate_components(pairs, ["ticker"], fit_regression).filter(
        col("pair_count") >= MIN_OBSERVATIONS
    )


def compute_spillover(
    daily_returns: DataFrame, instruments: DataFrame, benchmark: str
) -> DataFrame:
    """Regress each country's overnight returns on the benchmark's latest intraday return from the past week."""
    is_benchmark = col("ticker") == benchmark
    signal_end_date = least(
        lead("trade_date").over(returns.date_ordered_window()),
        date_add("trade_date", SPILLOVER_LOOKBACK_DAYS),
    )
    signals = (
        daily_returns.filter(is_benchmark)
        .withColumn("last_day", signal_end_date)
        .select(
            explode(sequence(date_add("trade_date", 1), "last_day")).alias(
                "trade_date"
            ),
            col("log_intraday").alias("signal"),
        )
    )
    # Safe to broadcast: there is at most one signal per date.
    pairs = with_country(daily_returns.filter(~is_benchmark), instruments).join(
        broadcast(signals), "trade_date"
    )
    return (
        pairs.groupBy("country")
        .agg(
            count("*").alias("pair_count"),
            slope("log_overnight", "signal").alias("slope"),
            correlation("signal", "log_overnight").alias("correlation"),
        )
        .filter(col("pair_count") >= MIN_OBSERVATIONS)
    )


def compute_reversal_correlations(bars: DataFrame) -> DataFrame:
    """Correlate each ticker's overnight, intraday and next overnight log returns over adjacent usable bars."""
    next_log_overnight = lead(when(returns.is_usable(), ln("overnight"))).over(
        returns.date_ordered_window()
    )
    pairs = returns.filter_usable_days(
        returns.compute_daily_ratios(bars).withColumn("next_night", next_log_overnight)
    )
    return (
        pairs.filter(col("next_night").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("pair_count"),
            correlation("log_overnight", "log_intraday").alias("night_to_day"),
            correlation("log_intraday", "next_night").alias("day_to_night"),
            correlation("log_overnight", "next_night").alias("night_to_night"),
        )
        .filter(col("pair_count") >= MIN_OBSERVATIONS)
    )


def compute_country_correlations(
    daily_returns: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute pairwise correlations of countries' mean log returns over their common trading dates.

    Returns are averaged to one row per country and date before the self-join.
    """
    daily_means = (
        with_country(daily_returns, instruments)
        .groupBy("trade_date", "country")
        .agg(*(avg(f"log_{component}").alias(component) for component in COMPONENTS))
    )
    left, right = (
        daily_means.toDF(
            "trade_date", *(f"{name}_{suffix}" for name in ("country", *COMPONENTS))
        )
        for suffix in "ab"
    )
    return (
        left.join(right, "trade_date")
        .filter(col("country_a") < col("country_b"))
        .groupBy("country_a", "country_b")
        .agg(
            count("*").alias("date_count"),
            *(
                correlation(f"{component}_a", f"{component}_b").alias(
                    f"{component}_correlation"
                )
                for component in COMPONENTS
            ),
        )
        .filter(col("date_count") >= MIN_OBSERVATIONS)
    )
