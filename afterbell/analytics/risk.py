"""Per-instrument time series risk metrics. Each needs only a single shuffle by ticker."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    shiftleft,
    sqrt,
    stddev,
    unix_date,
    var_pop,
    when,
)

from afterbell.functions.ratios import gain_flag
from afterbell.functions.stats import annualise_volatility, zero_if_below
from afterbell.operators import returns
from afterbell.schemas import BAR_KEY, COMPONENTS, TRADING_DAYS_PER_YEAR

QUARTER_DAYS = 63
EWMA_DECAY = 0.94
# Weights grow as decay ** -day, so they are reset in each block, well before they could overflow.
EWMA_BLOCK_DAYS = 512
MIN_DAYS = 20


def _assign_blocks(daily_df: DataFrame, block_size: int) -> DataFrame:
    """Split each ticker's rows into consecutive blocks, adding the `block` index and the zero-based offset `step`."""
    index = row_number().over(returns.date_ordered_window()) - 1
    return daily_df.withColumns(
        {"block": floor(index / block_size), "step": index % block_size}
    )


def _within_block_window(order: Column) -> WindowSpec:
    return (
        Window.partitionBy("ticker", "block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _across_blocks_window() -> WindowSpec:
    """Return a date-ordered window, keyed by block and step so it shares a sort with `_within_block_window`."""
    return Window.partitionBy("ticker").orderBy("block", "step")


def rolling_returns(daily_df: DataFrame, window_size: int = QUARTER_DAYS) -> DataFrame:
    """Compute growth and annualised volatility over each full rolling window of `window_size` days.

    Each window is the head of the current block plus the tail of the previous one. Pooling their
    moments costs the same for any window size and, unlike subtracting running sums, loses no
    precision when a low-volatility window follows a high-volatility one.
    """

    def running_moments(segment: str, order: Column) -> dict[str, Column]:
        window = _within_block_window(order)
        return {
            f"{component}_{segment}_{moment}": agg_func(f"log_{component}").over(window)
            for component in COMPONENTS
            for moment, agg_func in (("mean", avg), ("var", var_pop))
        }

    tail_moments = running_moments("tail", desc("step"))
    moments_df = (
        _assign_blocks(daily_df, window_size)
        .withColumns(tail_moments)
        .withColumns(running_moments("head", asc("step")))
        .withColumns(
            {
                name: lag(name, window_size - 1).over(_across_blocks_window())
                for name in tail_moments
            }
        )
        .dropna(subset=list(tail_moments))
    )
    head_size = col("step") + 1
    tail_size = window_size - head_size
    growth_cols, volatility_cols = [], []
    for component in COMPONENTS:
        head_mean = col(f"{component}_head_mean")
        tail_mean = col(f"{component}_tail_mean")
        ss_within = head_size * col(f"{component}_head_var") + tail_size * col(
            f"{component}_tail_var"
        )
        ss_between = head_size * tail_size / window_size * (head_mean - tail_mean) ** 2
        growth_cols.append(
            exp(head_size * head_mean + tail_size * tail_mean).alias(
                f"{component}_growth"
            )
        )
        volatility_cols.append(
            annualise_volatility(
                sqrt((ss_within + ss_between) / (window_size - 1))
            ).alias(f"{component}_vol")
        )
    return moments_df.select(*BAR_KEY, *growth_cols, *volatility_cols)


def ewma_volatility(
    daily_df: DataFrame, decay: float = EWMA_DECAY, block_days: int = EWMA_BLOCK_DAYS
) -> DataFrame:
    """Compute annualised volatility from an EWMA of squared log returns, seeded with the first observation.

    Within a block, the recursion is a weighted running sum. The final values of earlier blocks
    are decayed and carried forward, so the full history contributes.
    """
    step = col("step")
    alpha = when((col("block") == 0) & (step == 0), 1.0).otherwise(1 - decay)
    block_ewma_cols = {}
    prior_block_cols = {}
    volatility_cols = []
    for component in COMPONENTS:
        weighted = alpha * col(f"log_{component}") ** 2 * F.pow(decay, -step)
        block_ewma_cols[f"{component}_own"] = F.sum(weighted).over(
            _within_block_window(asc("step"))
        ) * F.pow(decay, step)
        block_end = when(step == block_days - 1, col(f"{component}_own"))
        preceding_window = _across_blocks_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_block_cols[f"{component}_ends"] = collect_list(block_end).over(
            preceding_window
        )
        carryover = aggregate(
            f"{component}_ends", lit(0.0), lambda acc, x: acc * decay**block_days + x
        )
        variance = col(f"{component}_own") + carryover * F.pow(decay, step + 1)
        volatility_cols.append(
            annualise_volatility(sqrt(variance)).alias(f"{component}_vol")
        )
    return (
        _assign_blocks(daily_df, block_days)
        .withColumns(block_ewma_cols)
        .withColumns(prior_block_cols)
        .select(*BAR_KEY, *volatility_cols)
    )


def compute_risk_profile(daily_df: DataFrame) -> DataFrame:
    """Compute annualised log return, volatility and their ratio for intraday, overnight and total returns."""
    profile_df = returns.aggregate_components(
        daily_df.withColumn("log_total", col("log_intraday") + col("log_overnight")),
        ["ticker"],
        lambda component: [
            count("*").alias("day_count"),
            zero_if_below(TRADING_DAYS_PER_YEAR * avg(f"log_{component}"), 1e-9).alias(
                "annual_return"
            ),
            annualise_volatility(stddev(f"log_{component}")).alias("annual_vol"),
        ],
        (*COMPONENTS, "total"),
    )
    reward_to_risk = when(
        col("annual_vol") >= 1e-9, col("annual_return") / col("annual_vol")
    )
    return profile_df.filter(col("day_count") >= MIN_DAYS).withColumn(
        "reward_to_risk", reward_to_risk
    )


def compute_drawdowns(daily_df: DataFrame) -> DataFrame:
    """Compute each cumulative return's lowest and final value relative to its running peak, which starts at 1."""
    running_window = returns.cumulative_window()
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def ratio_to_peak(component: str) -> Column:
        log_level = col(f"{component}_level")
        return exp(
            log_level - greatest(F.max(log_level).over(running_window), lit(0.0))
        )

    def drawdown_aggregates(component: str) -> list[Column]:
        at_trough = col(f"{component}_depth") <= col(f"{component}_worst") + 1e-9
        return [
            F.min(f"{component}_depth").alias("worst_depth"),
            F.min(when(at_trough, col("trade_date"))).alias("trough_date"),
            max_by(f"{component}_depth", "trade_date").alias("final_depth"),
        ]

    drawdowns_df = (
        daily_df.withColumns(
            {
                f"{component}_level": F.sum(f"log_{component}").over(running_window)
                for component in COMPONENTS
            }
        )
        .withColumns(
            {f"{component}_depth": ratio_to_peak(component) for component in COMPONENTS}
        )
        .withColumns(
            {
                f"{component}_worst": F.min(f"{component}_depth").over(full_window)
                for component in COMPONENTS
            }
        )
    )
    return returns.aggregate_components(drawdowns_df, ["ticker"], drawdown_aggregates)


def compute_streaks(returns_df: DataFrame) -> DataFrame:
    """Count the 'up' and 'down' streaks per component and find the longest, breaking ties by earliest start.

    A window tags each row with its streak's start, so the aggregation has four groups per ticker, not one per streak.
    """
    date_window = returns.date_ordered_window()
    running_window = returns.cumulative_window()
    change_flags = {
        f"{component}_turns": ~gain_flag(component).eqNullSafe(
            lag(gain_flag(component)).over(date_window)
        )
        for component in COMPONENTS
    }
    position_cols = {
        "row_no": row_number().over(date_window),
        "follows_no_date": isnull(lag("trade_date").over(date_window)),
    }
    start_cols = {}
    for component in COMPONENTS:
        is_streak_start = col(f"{component}_turns")
        start_cols[f"{component}_first_row"] = F.max(
            when(is_streak_start, col("row_no"))
        ).over(running_window)
        start_cols[f"{component}_start"] = F.max(
            when(is_streak_start | col("follows_no_date"), col("trade_date"))
        ).over(running_window)

    def streak_columns(component: str) -> list[Column]:
        return [
            when(gain_flag(component) == 1, "up").otherwise("down").alias("direction"),
            (col("row_no") - col(f"{component}_first_row") + 1)
            .cast("long")
            .alias("days"),
            col(f"{component}_start").alias("start_date"),
        ]

    longest_then_earliest = shiftleft("days", 32) - unix_date("start_date")
    return (
        returns.stack_components(
            returns_df.withColumns(change_flags | position_cols).withColumns(
                start_cols
            ),
            BAR_KEY,
            streak_columns,
        )
        .groupBy("ticker", "component", "direction")
        .agg(
            count_if(col("days") == 1).alias("streak_count"),
            F.max("days").alias("longest_days"),
            max_by("start_date", longest_then_earliest).alias("start_date"),
            max_by("trade_date", longest_then_earliest).alias("end_date"),
        )
    )
