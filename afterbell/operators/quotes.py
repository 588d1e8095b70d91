"""Normalize raw quotes from any supported layout into complete bars."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from afterbell.functions.dates import MonthRange
from afterbell.operators.ordered import forward_fill
from afterbell.operators.requests import to_ticker_df
from afterbell.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DOWNLOAD_ORDER_COLUMNS,
    VALUE_ARRAY_COLUMNS,
    to_published,
)
from afterbell.sources.matching import deduplicate_in_buckets

# Longer ticker lists use a semi join instead of being inlined in the query plan.
MAX_ISIN_TICKERS = 1_000


def is_missing(column: str) -> Column:
    """Check for null or NaN, both of which providers use for missing data. Zero is a valid value."""
    return col(column).isNull() | isnan(column)


def is_complete(values: Sequence[str] = BAR_VALUE_COLUMNS) -> Column:
    return reduce(operator.and_, (~is_missing(column) for column in values))


def filter_complete_quotes(
    quotes: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Drop rows with any missing value, even in columns that return calculations do not use."""
    return quotes.filter(is_complete(values))


def filter_by_tickers(
    quotes: DataFrame, tickers: DataFrame | Iterable[str]
) -> DataFrame:
    """Keep rows that exactly match the given tickers. A short list is pushed down to the scan as a predicate."""
    if isinstance(tickers, list | tuple | set) and len(tickers) <= MAX_ISIN_TICKERS:
        return quotes.filter(
            col("ticker").isin([ticker for ticker in tickers if ticker])
        )
    return quotes.join(
        to_ticker_df(quotes.sparkSession, tickers), "ticker", "left_semi"
    ).select(*quotes.columns)


def filter_by_months(quotes: DataFrame, months: MonthRange) -> DataFrame:
    return quotes.filter(months.contains("trade_date"))


def get_latest_download(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the `values`, `fetched_at` and `run_id` of the latest download for each key.

    Partial aggregation reduces a frequently fetched key to one row per task before the shuffle.
    """
    latest = F.max(struct(*DOWNLOAD_ORDER_COLUMNS, *values))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def current_bars(
    quotes: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest complete quote for each ticker and date, ignoring newer incomplete quotes."""
    return get_latest_download(filter_complete_quotes(quotes), BAR_KEY, values)


def extra_columns(bars_df: DataFrame) -> StructType:
    """Return the published schema of any provider columns beyond the bar key and the six value columns."""
    names = [name.lower() for name in (*bars_df.columns, "merge_action")]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"the extra columns {duplicates} have names that are in use")
    return to_published(bars_df.drop(*BAR_KEY, *BAR_VALUE_COLUMNS)).schema


def get_current_bars(quotes: DataFrame, num_buckets: int = 0) -> DataFrame:
    """Return the current bars, keeping each selected quote's extra columns and dropping its download metadata.

    If `num_buckets` is set, the deduplication shuffle also buckets the bars by ticker for a downstream merge.
    """
    extra_cols = quotes.drop(
        *BAR_KEY, *BAR_VALUE_COLUMNS, *DOWNLOAD_ORDER_COLUMNS
    ).columns
    deduplicate = partial(current_bars, values=[*BAR_VALUE_COLUMNS, *extra_cols])
    return deduplicate_in_buckets(quotes, "ticker", num_buckets, deduplicate).drop(
        *DOWNLOAD_ORDER_COLUMNS
    )


def get_requested_bars(
    quotes: DataFrame, tickers: DataFrame | Iterable[str], months: MonthRange
) -> DataFrame:
    """Return the current bars, including extra columns, for the given tickers and months.

    Tickers are filtered after the aggregation, which removes key skew. Spark pushes the
    filter down to the scan when the ticker list is small enough to broadcast.
    """
    return filter_by_tickers(
        get_current_bars(filter_by_months(quotes, months)), tickers
    )


def unpivot_frames(frames_df: DataFrame) -> DataFrame:
    """Explode each date's value arrays, which are aligned with `tickers`, into one row per ticker.

    Null or short arrays produce nulls. Frames are deduplicated by run and date.
    """
    exploded_df = frames_df.dropDuplicates(["run_id", "trade_date"]).select(
        "*", posexplode("tickers").alias("slot", "ticker")
    )
    value_cols = (
        get(array_col, col("slot")).alias(name)
        for name, array_col in VALUE_ARRAY_COLUMNS.items()
    )
    return exploded_df.select("run_id", *BAR_KEY, *value_cols)


def unpivot_columns(
    wide_df: DataFrame,
    field_mapping: Mapping[str, str],
    date_column: str = "Date",
    separator: str = "__",
) -> DataFrame:
    """Unpivot a wide download with `<field><separator><ticker>` columns into one row per ticker and date.

    `field_mapping` maps source field names to output column names. Missing columns produce nulls.
    """
    source_cols = {}
    for name in wide_df.columns:
        field, matched_separator, ticker = name.partition(separator)
        if matched_separator and field in field_mapping:
            source_cols[ticker, field] = col("`" + name.replace("`", "``") + "`")
    if not source_cols:
        raise ValueError(
            f"no column is named <field>{separator}<ticker> for any of {list(field_mapping)}"
        )

    def build_bar_struct(ticker: str) -> Column:
        value_cols = (
            source_cols.get((ticker, field), lit(None)).cast("double").alias(name)
            for field, name in field_mapping.items()
        )
        return struct(lit(ticker).alias("ticker"), *value_cols)

    bar_structs = array(
        *(
            build_bar_struct(ticker)
            for ticker in dict.fromkeys(ticker for ticker, _ in source_cols)
        )
    )
    return wide_df.select(
        col(date_column).alias("trade_date"), inline(bar_structs)
    ).select(*BAR_KEY, *field_mapping.values())


def fill_stacked_dates(stacked_df: DataFrame) -> DataFrame:
    """Forward-fill `trade_date` from date rows to ticker rows, flagging the filled rows with `was_filled`."""
    flagged_df = stacked_df.withColumn("was_filled", col("trade_date").isNull())
    filled_df = forward_fill(flagged_df, "trade_date", ["run_id"], "row_no")
    return filled_df.withColumn(
        "was_filled", col("was_filled") & col("trade_date").isNotNull()
    )


def unstack(stacked_df: DataFrame) -> DataFrame:
    """Convert a stacked download to complete, dated bars, dropping its date rows and row numbers."""
    dated_df = fill_stacked_dates(stacked_df).filter(col("trade_date").isNotNull())
    return filter_complete_quotes(dated_df).select(
        "run_id", *BAR_KEY, *BAR_VALUE_COLUMNS
    )
