"""Data quality checks for issues in stored bars that would distort overnight and intraday returns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    least,
    median,
    when,
    year,
)

from afterbell.functions.dates import count_distinct_dates
from afterbell.operators import returns
from afterbell.operators.instruments import with_country
from afterbell.schemas import BAR_KEY, PRICE_COLUMNS, PUBLISHED_BAR_NAMES
from afterbell.sources.rules import ValidationRule

MIN_DAYS = 20
OUTLIER_SCORE_THRESHOLD = 10


def audit_keys(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per ticker and key integrity issue in the two tables. Both may contain duplicates."""
    bar_counts = bars.groupBy("ticker").agg(
        F.count("*").alias("bar_rows"), count_distinct_dates().alias("dates")
    )
    instrument_counts = instruments.groupBy("ticker").agg(
        F.count("*").alias("listings")
    )
    date_count = col("dates")
    listing_count = col("listings")
    issue_counts = {
        "repeated_bars": col("bar_rows") - date_count,
        "repeated_instrument": listing_count - 1,
        "no_instrument": when(listing_count.isNull(), date_count),
        "no_bars": date_count.isNull().cast("long"),
        "single_bar": (date_count == 1).cast("long"),
    }
    return (
        bar_counts.join(instrument_counts, "ticker", "full")
        .unpivot(
            "ticker",
            [count.alias(name) for name, count in issue_counts.items()],
            "problem",
            "row_count",
        )
        .filter(col("row_count") > 0)
    )


def _bar_violation_conditions(get_column: Callable[[str], Column]) -> dict[str, Column]:
    low = get_column("low_price")
    high = get_column("high_price")
    return {
        "non_positive_price": least(*map(get_column, PRICE_COLUMNS)) <= 0,
        "high_below_low": high < low,
        "open_outside_range": ~get_column("open_price").between(low, high),
        "close_outside_range": ~get_column("close_price").between(low, high),
        "negative_volume": get_column("volume") < 0,
    }


def build_bar_quality_rules(tolerance: float) -> list[ValidationRule]:
    """Build validation rules for the bar table. `tolerance` is the fraction of bars allowed to fail each rule."""
    violations = _bar_violation_conditions(lambda name: col(PUBLISHED_BAR_NAMES[name]))
    return [
        ValidationRule(name, ~is_violated, tolerance)
        for name, is_violated in violations.items()
    ]


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return invalid bars, deduplicated by key, with their `broken_rules`. The input may contain duplicates."""
    violations = _bar_violation_conditions(col)
    violated_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )
    return (
        bars.filter(greatest(*violations.values()))
        .dropDuplicates(list(BAR_KEY))
        .withColumn("broken_rules", violated_rules)
    )


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return an `is_open` flag and a running count of `open_days` for each `country` and date with a bar.

    A market counts as open if at least half of the tickers listed on that date have a bar.
    The listed count is a running sum over first and last bars, which avoids exploding tickers across dates.
    Requires the `country`, `previous_date` and `next_date` columns.
    """
    running_window = returns.cumulative_window(["country"])
    listed_count = F.sum(col("joined") - col("left")).over(running_window) + col("left")
    return (
        bars.groupBy("country", "trade_date")
        .agg(
            F.count("*").alias("traded"),
            count_if(col("previous_date").isNull()).alias("joined"),
            count_if(col("next_date").isNull()).alias("left"),
        )
        .withColumn("is_open", 2 * col("traded") >= listed_count)
        .select(
            "country",
            "trade_date",
            "is_open",
            count_if("is_open").over(running_window).alias("open_days"),
        )
    )


def find_trading_gaps(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find pairs of consecutive bars that skip at least one trading day in the ticker's market."""
    date_window = returns.date_ordered_window()
    adjacent_dates = {
        "previous_date": lag("trade_date").over(date_window),
        "next_date": lead("trade_date").over(date_window),
    }
    enriched_bars = with_country(bars.withColumns(adjacent_dates), instruments)
    calendar = build_trading_calendar(enriched_bars)

    def select_open_days(date_alias: str, count: Column, count_alias: str) -> DataFrame:
        return calendar.select(
            "country", col("trade_date").alias(date_alias), count.alias(count_alias)
        )

    gap_start_counts = select_open_days("last_bar_date", col("open_days"), "until_last")
    gap_end_counts = select_open_days(
        "next_bar_date", col("open_days") - col("is_open").cast("int"), "before_next"
    )
    return (
        enriched_bars.filter(datediff("next_date", "trade_date") > 1)
        .withColumnsRenamed(
            {"trade_date": "last_bar_date", "next_date": "next_bar_date"}
        )
        .join(gap_start_counts, ["country", "last_bar_date"])
        .join(gap_end_counts, ["country", "next_bar_date"])
        .withColumn("missed_days", (col("before_next") - col("until_last")).cast("int"))
        .filter(col("missed_days") > 0)
        .select("ticker", "last_bar_date", "next_bar_date", "country", "missed_days")
    )


def count_stale_opens(bars: DataFrame) -> DataFrame:
    """Count the days on which the open equals the previous close, per ticker and year."""
    compared_days = col("compared_days")
    stale_days = col("stale_days")
    return (
        returns.with_previous_bar(bars)
        .filter(col("previous_date").isNotNull())
        .groupBy("ticker", year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("compared_days"),
            count_if(col("open_price") == col("previous_close")).alias("stale_days"),
        )
        .withColumns(
            {
                "stale_share": stale_days / compared_days,
                "suspect": (compared_days >= MIN_DAYS)
                & (2 * stale_days >= compared_days),
            }
        )
    )


def overnight_outliers(daily_returns: DataFrame) -> DataFrame:
    """Find overnight log returns more than ten median absolute deviations (MAD) from the ticker's median."""
    ticker_window = Window.partitionBy("ticker")
    deviation = col("deviation")
    mad = col("spread")
    return (
        daily_returns.withColumn(
            "deviation",
            col("log_overnight") - median("log_overnight").over(ticker_window),
        )
        .withColumns(
            {
                "spread": median(F.abs(deviation)).over(ticker_window),
                "day_count": F.count("*").over(ticker_window),
            }
        )
        .filter(
            (col("day_count") >= MIN_DAYS)
            & (mad > 0)
            & (F.abs(deviation) > OUTLIER_SCORE_THRESHOLD * mad)
        )
        .select(*BAR_KEY, "overnight", (deviation / mad).alias("score"))
    )
