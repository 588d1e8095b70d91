"""Backtest an overnight-only strategy that selects holdings each month without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lit,
    ln,
    product,
    sequence,
    trunc,
    when,
)

from afterbell.operators import returns


def select_monthly_holdings(
    bars: DataFrame, cost_factor: float, lookback_months: int, least_nights: int
) -> DataFrame:
    """Return the tickers held each month, with each position's `growth` and whether it is a new entry.

    Overnight returns are aggregated to one row per ticker and month, then exploded into the later months
    whose lookback period includes that row. All steps reuse the bars' partitioning by ticker.
    """
    overnight_returns = returns.compute_daily_ratios(bars).filter(
        (col("open_price") > 0) & (col("previous_close") > 0)
    )
    monthly = overnight_returns.groupBy(
        "ticker", trunc("trade_date", "month").alias("traded")
    ).agg(
        count("*").alias("nights"),
        F.sum(ln(col("overnight") * cost_factor)).alias("log_growth"),
    )
    exploded = monthly.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_months)))
    )
    is_past = col("age") > 0
    lookback_stats = exploded.groupBy(
        "ticker", add_months("traded", col("age")).alias("month_start")
    ).agg(
        F.sum(when(is_past, col("nights"))).alias("nights"),
        F.sum(when(is_past, col("log_growth"))).alias("past"),
        exp(F.sum(when(is_past, 0).otherwise(col("log_growth")))).alias("growth"),
    )
    holdings = lookback_stats.filter(
        (col("nights") >= least_nights) & (F.round(col("past") / col("nights"), 9) > 0)
    )
    last_held_month = lag("month_start").over(
        Window.partitionBy("ticker").orderBy("month_start")
    )
    is_entry = ~last_held_month.eqNullSafe(add_months("month_start", -1))
    return holdings.select(
        "ticker", "month_start", "growth", is_entry.alias("is_entry")
    )


def overnight_portfolio(
    bars: DataFrame,
    cost_factor: float = 0.9998,
    lookback_months: int = 12,
    least_nights: int = 60,
) -> DataFrame:
    """Compute the monthly capital of an equal-weight portfolio of tickers with positive trailing overnight returns.

    Returns are net of costs, and the portfolio stays in cash in months with no holdings. Bars must be
    deduplicated. The final window is unpartitioned but processes only one row per month.
    """
    holdings_by_month = select_monthly_holdings(
        bars, cost_factor, lookback_months, least_nights
    ).groupBy("month_start")
    monthly_stats = holdings_by_month.agg(
        count("*").alias("pick_count"),
        count_if("is_entry").alias("entry_count"),
        avg("growth").alias("growth"),
    )
    month_range = sequence(
        trunc(F.min("trade_date"), "month"),
        F.max("trade_date"),
        expr("INTERVAL 1 MONTH"),
    )
    calendar = bars.agg(month_range.alias("months")).select(
        explode("months").alias("month_start")
    )
    running_window = Window.orderBy("month_start")
    return (
        calendar.join(monthly_stats, "month_start", "left")
        .fillna({"pick_count": 0, "entry_count": 0, "growth": 1.0})
        .withColumn("capital", product("growth").over(running_window))
        .withColumn(
            "peak_capital", greatest(F.max("capital").over(running_window), lit(1.0))
        )
    )
