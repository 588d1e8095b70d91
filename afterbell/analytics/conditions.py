"""Overnight and intraday returns segmented by calendar, market trend and trading volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    weekday,
    when,
)

from afterbell.functions.ratios import gain_flag
from afterbell.operators import returns
from afterbell.operators.instruments import with_region
from afterbell.schemas import COMPONENTS

MAX_GAP_NIGHTS = 5
TREND_WINDOW_BARS = 63
VOLUME_WINDOW_BARS = 20
HIGH_VOLUME_RATIO = 1.5
LOW_VOLUME_RATIO = 0.5


def compute_calendar_effects(daily_returns: DataFrame) -> DataFrame:
    """Compute mean ratios by weekday (Monday is 1) and number of nights since the previous bar."""
    gap_nights = least(datediff("trade_date", "previous_date"), lit(MAX_GAP_NIGHTS))
    return daily_returns.groupBy(
        (weekday("trade_date") + 1).alias("weekday_no"), gap_nights.alias("nights")
    ).agg(
        count("*").alias("day_count"),
        *returns.mean_ratios(),
        avg(gain_flag("overnight")).alias("overnight_share"),
    )


def classify_market_trend(benchmark_bars: DataFrame) -> DataFrame:
    """Return the `market_state` effective from the day after each benchmark bar through the next bar's date.

    The market is 'falling' while the close is below its moving average.
    """
    date_window = returns.date_ordered_window()
    diff_from_average = col("close_price") - avg("close_price").over(
        date_window.rowsBetween(1 - TREND_WINDOW_BARS, 0)
    )
    return benchmark_bars.select(
        date_add("trade_date", 1).alias("since"),
        lead("trade_date").over(date_window).alias("until"),
        when(F.round(diff_from_average, 6) < 0, "falling")
        .otherwise("rising")
        .alias("market_state"),
    )


def compute_returns_by_trend(
    daily_returns: DataFrame, benchmark_bars: DataFrame, ticker_regions: DataFrame
) -> DataFrame:
    """Compute mean ratios per region and market trend, using the trend as of the previous close.

    Returns are pre-aggregated by region and date, and the trend is exploded to one row per calendar day,
    so the as-of lookup is an equi-join of two small tables.
    """
    trend = classify_market_trend(benchmark_bars)
    daily_trend = trend.select(
        explode(sequence("since", "until")).alias("trade_date"), "market_state"
    )
    latest_trend = (
        trend.filter(col("until").isNull())
        .select(struct("since", "market_state"))
        .scalar()
    )
    state_after_last_bar = when(
        col("trade_date") >= latest_trend["since"], latest_trend["market_state"]
    )
    return (
        with_region(daily_returns, ticker_regions)
        .groupBy("region_name", "trade_date")
        .agg(
            count("*").alias("days"),
            *(F.sum(component).alias(component) for component in COMPONENTS),
        )
        .join(daily_trend, "trade_date", "left")
        .withColumn("market_state", coalesce("market_state", state_after_last_bar))
        .filter(col("market_state").isNotNull())
        .groupBy("region_name", "market_state")
        .agg(
            F.sum("days").alias("day_count"),
            *(
                (F.sum(component) / F.sum("days")).alias(f"mean_{component}")
                for component in COMPONENTS
            ),
        )
    )


def compute_returns_by_volume(bars: DataFrame, ticker_regions: DataFrame) -> DataFrame:
    """Compute mean ratios per region after a day of heavy, normal or light trading. Requires `volume`."""
    date_window = returns.date_ordered_window()
    scaled_volume = VOLUME_WINDOW_BARS * col("last_volume")
    baseline_volume = col("usual_volume")
    is_heavy = scaled_volume >= HIGH_VOLUME_RATIO * baseline_volume
    is_light = scaled_volume < LOW_VOLUME_RATIO * baseline_volume
    volume_band = when(is_heavy, "heavy").when(is_light, "light").otherwise("normal")
    daily_returns = (
        returns.compute_daily_ratios(bars)
        .withColumns(
            {
                "last_volume": lag("volume").over(date_window),
                "usual_volume": F.sum("volume").over(
                    date_window.rowsBetween(-VOLUME_WINDOW_BARS - 1, -2)
                ),
                "earlier_bars": row_number().over(date_window) - 1,
            }
        )
        .filter(
            returns.is_usable()
            & (col("earlier_bars") > VOLUME_WINDOW_BARS)
            & (scaled_volume > 0)
            & (baseline_volume > 0)
        )
    )
    return (
        with_region(daily_returns, ticker_regions)
        .groupBy("region_name", volume_band.alias("volume_band"))
        .agg(count("*").alias("day_count"), *returns.mean_ratios())
    )
