"""Events that move a price or a symbol without moving anyone's wealth: dividends, splits and renamings.

They all take effect between two sessions, so left alone they are booked as overnight returns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    ln,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from afterbell.functions.ratios import compound
from afterbell.operators import returns
from afterbell.schemas import BAR_KEY, BAR_VALUE_COLUMNS

MIN_DIVIDEND_YIELD = 0.002
# The usual ratios of splits and reverse splits.
SPLIT_FACTORS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
# In log terms: the largest move that is ordinary, and how far a jump may always be from its factor.
MAX_NON_SPLIT_MOVE = 0.2
MIN_SPLIT_TOLERANCE = 0.02
SPLIT_TOLERANCE_MULTIPLIER = 6
MAX_SPLIT_GAP_DAYS = 7
# Of the closes on either side of a split, all but one must stay at that side's level.
PRICE_LEVEL_WINDOW_BARS = 5


def find_ex_dividend_days(bars: DataFrame) -> DataFrame:
    """Days on which the adjustment factor steps up by more than price rounding explains. Bars need `adj_close`."""
    factor = when(
        least("adj_close", "close_price") > 0, col("adj_close") / col("close_price")
    )
    implied = col("implied_yield")
    return (
        returns.compute_daily_ratios(bars)
        .withColumn(
            "implied_yield",
            1 - try_divide(lag(factor).over(returns.date_ordered_window()), factor),
        )
        .filter((implied > 0) & (F.round(implied, 9) >= MIN_DIVIDEND_YIELD))
        .select(
            *BAR_KEY,
            implied,
            (implied * col("previous_close")).alias("implied_dividend"),
            "overnight",
        )
    )


def compute_dividend_effect(bars: DataFrame) -> DataFrame:
    """Overnight growth on raw and on dividend-adjusted prices. Bars need `adj_close`."""
    previous_adjusted = lag("adj_close").over(returns.date_ordered_window())
    adjusted_open = col("open_price") * col("adj_close") / col("close_price")
    return (
        returns.compute_daily_ratios(bars)
        .withColumn("previous_adjusted", previous_adjusted)
        .filter(col("previous_close") > 0)
        .filter(
            least("open_price", "close_price", "adj_close", "previous_adjusted") > 0
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            compound("overnight").alias("raw_overnight_cumul"),
            compound(adjusted_open / col("previous_adjusted")).alias(
                "adjusted_overnight_cumul"
            ),
        )
        .withColumn(
            "dividend_factor",
            try_divide("adjusted_overnight_cumul", "raw_overnight_cumul"),
        )
    )


def compute_split_factor_margins() -> dict[float, float]:
    """For each factor, a quarter of the log distance to its closest neighbour, so that most jumps match none."""
    logs = [0, *map(math.log, SPLIT_FACTORS), math.inf]
    return {
        factor: min(own - lower, upper - own) / 4
        for factor, lower, own, upper in zip(SPLIT_FACTORS, logs, logs[1:], logs[2:])
    }


def _is_price_level_stable(level: str, offsets: range) -> Column:
    closes = (
        lead("close_price", offset).over(returns.date_ordered_window())
        for offset in offsets
    )
    near = (
        when(F.abs(ln(try_divide(close, level))) < MAX_NON_SPLIT_MOVE, 1).otherwise(0)
        for close in closes
    )
    return sum(near) >= PRICE_LEVEL_WINDOW_BARS - 1


def with_detected_splits(bars: DataFrame) -> DataFrame:
    """Every bar with its ratios and, where a split took effect at its open, the `new_shares` per old share.

    A split is one night's jump by a usual factor, give or take what the ticker moves in a night anyway, between
    two levels that both hold for several bars. A wrong price jumps back, a crash seldom hits a factor, and
    over a long break anything can happen. A split in the first or last few bars cannot be confirmed.
    """
    size = F.abs(ln("overnight"))
    typical = avg(when(size < MAX_NON_SPLIT_MOVE, size)).over(
        Window.partitionBy("ticker")
    )
    tolerance = greatest(SPLIT_TOLERANCE_MULTIPLIER * typical, lit(MIN_SPLIT_TOLERANCE))
    matches = (
        when(
            F.abs(size - math.log(factor)) <= least("tolerance", lit(margin)),
            float(factor),
        )
        for factor, margin in compute_split_factor_margins().items()
    )
    factor = coalesce(*matches)
    is_lasting = _is_price_level_stable(
        "previous_close", range(-PRICE_LEVEL_WINDOW_BARS, 0)
    ) & _is_price_level_stable("open_price", range(PRICE_LEVEL_WINDOW_BARS))
    is_one_night = datediff("trade_date", "previous_date") <= MAX_SPLIT_GAP_DAYS
    is_jump = col("is_lasting") & is_one_night & (size >= MAX_NON_SPLIT_MOVE)
    new_shares = when(is_jump, when(col("overnight") < 1, factor).otherwise(1 / factor))
    measured = returns.compute_daily_ratios(bars).withColumns(
        {"tolerance": tolerance, "is_lasting": is_lasting}
    )
    return measured.withColumn("new_shares", new_shares).drop("tolerance", "is_lasting")


def find_unadjusted_splits(bars: DataFrame) -> DataFrame:
    """The splits that the prices were never adjusted for, with the night's ratio before and after adjusting."""
    splits = with_detected_splits(bars).filter(col("new_shares").isNotNull())
    adjusted = col("overnight") * col("new_shares")
    return splits.select(
        *BAR_KEY, "new_shares", "overnight", adjusted.alias("adjusted_overnight")
    )


def compute_split_effect(bars: DataFrame) -> DataFrame:
    """Each ticker's final values with its splits taken out, and whether that changes which component wins."""
    by_day = col("intraday_cumul")
    raw_wins, adjusted_wins = (
        col(f"{kind}_overnight_cumul") - by_day >= 1e-9 for kind in ("raw", "adjusted")
    )
    return (
        with_detected_splits(bars)
        .filter(returns.is_return_row())
        .groupBy("ticker")
        .agg(
            count("new_shares").alias("split_count"),
            compound("intraday").alias("intraday_cumul"),
            compound("overnight").alias("raw_overnight_cumul"),
            compound(col("overnight") * coalesce("new_shares", lit(1.0))).alias(
                "adjusted_overnight_cumul"
            ),
        )
        .withColumn("changes_winner", raw_wins != adjusted_wins)
    )


def splice_ticker_histories(
    bars: DataFrame,
    groups: DataFrame,
    values: Sequence[str] = returns.RETURN_PRICE_COLUMNS,
) -> DataFrame:
    """One history per instrument, with its group as `ticker` and each bar's own as `source_ticker`.

    `groups` gives each ticker's `group_ticker`. Where histories overlap, the smallest ticker's bar counts.
    That choice is an aggregate, so copies and a crowd of aliases become one bar per date before a history is ordered.
    """
    chosen = min_by(struct(col("ticker").alias("source_ticker"), *values), "ticker")
    spliced = (
        bars.join(groups, "ticker")
        .groupBy("group_ticker", "trade_date")
        .agg(chosen.alias("bar"))
    )
    return spliced.select(col("group_ticker").alias("ticker"), "trade_date", "bar.*")


def compute_spliced_totals(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Final values per instrument, over the joined histories of all its tickers."""
    totals = returns.get_final_cumulative_returns(
        returns.return_rows(splice_ticker_histories(bars, groups))
    )
    return totals.withColumnRenamed("ticker", "group_ticker")


def adjusted_bars(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Each instrument's joined history in the terms of its last day, so that no split or dividend shows as a move.

    Bars whose open, close or adjusted close is not positive are left out. `split_factor` is what all later splits do
    to a price, a half for one of two for one, and `dividend_factor` is the bar's adjusted close over its close. Prices
    are multiplied by both, and the volume is divided by the first. Wrong highs, lows and volumes stay wrong.
    """
    history = splice_ticker_histories(bars, groups, BAR_VALUE_COLUMNS).filter(
        least("open_price", "close_price", "adj_close") > 0
    )
    # A frame that ends with the partition would be added up anew for every row, so time runs backwards here.
    later = (
        Window.partitionBy("ticker")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factors = {
        "split_factor": coalesce(product(1 / col("new_shares")).over(later), lit(1.0)),
        "dividend_factor": try_divide("adj_close", "close_price"),
    }
    traded = ("open_price", "high_price", "low_price", "close_price")
    return (
        with_detected_splits(history)
        .withColumns(factors)
        .select(
            col("ticker").alias("group_ticker"),
            "trade_date",
            "source_ticker",
            *(
                (col(price) * col("split_factor") * col("dividend_factor")).alias(price)
                for price in traded
            ),
            try_divide("volume", "split_factor").alias("volume"),
            *factors,
        )
    )
