"""Compute daily and cumulative returns from bars.

A series is the bars of one ticker. After deduplication it has at most one row per date, so every
window partition is bounded by the calendar, and all windows share a single shuffle by ticker.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    inline,
    lag,
    lit,
    ln,
    sort_array,
    struct,
)

from afterbell.functions.ratios import (
    compound,
    gain_flag,
    intraday_ratio,
    overnight_ratio,
)
from afterbell.operators.instruments import with_instrument
from afterbell.schemas import COMPONENTS, PUBLISHED_RETURN_NAMES

TICKER_KEY = ("ticker",)
RETURN_PRICE_COLUMNS = ("open_price", "close_price")


def date_ordered_window(series: Sequence[str] = TICKER_KEY) -> WindowSpec:
    return Window.partitionBy(*series).orderBy("trade_date")


def cumulative_window(series: Sequence[str] = TICKER_KEY) -> WindowSpec:
    """Return a window over all rows of a series up to and including the current row."""
    return date_ordered_window(series).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def deduplicate_bars(
    bars_df: DataFrame,
    values: Sequence[str] = RETURN_PRICE_COLUMNS,
    series: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Drop duplicate bars, keeping the key and `values`, and leave the result partitioned by series.

    Partial aggregation removes duplicates before the shuffle, and each series' set holds one
    entry per date. `distinct()` would require a second shuffle for the downstream windows.
    """
    history = sort_array(collect_set(struct("trade_date", *values)))
    return (
        bars_df.groupBy(*series)
        .agg(history.alias("history"))
        .select(*series, inline("history"))
    )


def with_previous_bar(
    bars_df: DataFrame, series: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add `previous_date` and `previous_close` from the preceding row, regardless of any date gap."""
    window = date_ordered_window(series)
    return bars_df.withColumns(
        {
            "previous_date": lag("trade_date").over(window),
            "previous_close": lag("close_price").over(window),
        }
    )


def with_ratios(bars_df: DataFrame) -> DataFrame:
    """Add the `intraday` and `overnight` ratios. Requires a `previous_close` column."""
    return bars_df.withColumns(
        {"intraday": intraday_ratio(), "overnight": overnight_ratio()}
    )


def compute_daily_ratios(
    bars_df: DataFrame, series: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Return every bar with its intraday and overnight ratios. Bars must be deduplicated."""
    return with_ratios(with_previous_bar(bars_df, series))


def is_return_row() -> Column:
    """Check that a bar has an overnight ratio: it is not first in its series and does not follow a zero close."""
    return col("overnight").isNotNull()


def is_usable() -> Column:
    """Check that both ratios are positive, so that their log returns are defined."""
    return (col("intraday") > 0) & (col("overnight") > 0)


def return_rows(bars_df: DataFrame, series: Sequence[str] = TICKER_KEY) -> DataFrame:
    """Return the rows used for compounding. Each series' first bar is excluded, including its intraday return."""
    return compute_daily_ratios(bars_df, series).filter(is_return_row())


def filter_usable_days(ratios_df: DataFrame) -> DataFrame:
    """Keep days with positive ratios and add `log_intraday` and `log_overnight`."""
    return ratios_df.filter(is_usable()).withColumns(
        {f"log_{component}": ln(component) for component in COMPONENTS}
    )


def usable_days(bars_df: DataFrame) -> DataFrame:
    """Return the days used for statistics, with their ratios and log returns."""
    return filter_usable_days(compute_daily_ratios(bars_df))


def advantage() -> Column:
    """Return the overnight log return minus the intraday log return."""
    return col("log_overnight") - col("log_intraday")


def with_cumulative_returns(
    df: DataFrame, series: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add `intraday_cumul` and `overnight_cumul`, the running products of the ratios."""
    return df.withColumns(
        {
            f"{component}_cumul": compound(component, cumulative_window(series))
            for component in COMPONENTS
        }
    )


def with_gain_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"{component}_positive": gain_flag(component) for component in COMPONENTS}
    )


def enrich_returns(
    cumulative_df: DataFrame, instruments: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add gain flags, instrument name and country. Joining last keeps those strings out of the shuffle."""
    return with_instrument(with_gain_flags(cumulative_df), instruments).select(
        *PUBLISHED_RETURN_NAMES, *extra_cols
    )


def build_return_table(bars_df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute daily and cumulative returns for every instrument. Bars must be deduplicated."""
    return enrich_returns(with_cumulative_returns(return_rows(bars_df)), instruments)


def get_final_cumulative_returns(df: DataFrame) -> DataFrame:
    """Return each ticker's day count, date range and final cumulative return per component."""
    return df.groupBy("ticker").agg(
        count("trade_date").alias("day_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        *(compound(component).alias(f"{component}_cumul") for component in COMPONENTS),
    )


def mean_ratios() -> list[Column]:
    """Return the `mean_intraday` and `mean_overnight` aggregate expressions."""
    return [avg(component).alias(f"mean_{component}") for component in COMPONENTS]


def _component_structs(
    columns_fn: Callable[[str], Sequence[Column]], components: Sequence[str]
) -> Column:
    return array(
        *(
            struct(lit(component).alias("component"), *columns_fn(component))
            for component in components
        )
    )


def stack_components(
    df: DataFrame, id_cols: Sequence[str], columns_fn: Callable[[str], Sequence[Column]]
) -> DataFrame:
    """Unpivot each row into one row per `component`, with `id_cols` and the columns from `columns_fn(component)`."""
    return df.select(*id_cols, inline(_component_structs(columns_fn, COMPONENTS)))


def aggregate_components(
    df: DataFrame,
    keys: Sequence[str],
    aggregates_fn: Callable[[str], Sequence[Column]],
    components: Sequence[str] = COMPONENTS,
) -> DataFrame:
    """Return one row per group and `component`, aggregating all components in a single pass over the input."""
    component_structs = _component_structs(aggregates_fn, components)
    return (
        df.groupBy(*keys)
        .agg(component_structs.alias("parts"))
        .select(*keys, inline("parts"))
    )
