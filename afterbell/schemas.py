"""Input table schemas and the published column names of warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

BAR_KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
# Downloads are ordered by these columns; the latest download takes precedence.
DOWNLOAD_ORDER_COLUMNS = ("fetched_at", "run_id")
COMPONENTS = ("intraday", "overnight")
TRADING_DAYS_PER_YEAR = 252

# Wide-format downloads have one array per bar value column, aligned by index with the tickers array.
VALUE_ARRAY_COLUMNS = {
    "open_price": "open_prices",
    "high_price": "high_prices",
    "low_price": "low_prices",
    "close_price": "close_prices",
    "adj_close": "adj_closes",
    "volume": "volumes",
}

BAR_VALUES_DDL = ", ".join(f"{name} double" for name in BAR_VALUE_COLUMNS)
_VALUE_ARRAYS_DDL = ", ".join(
    f"{name} array<double>" for name in VALUE_ARRAY_COLUMNS.values()
)
_LINE_SCHEMA = "run_id bigint, line_no int, line_text string"

INPUT_TABLES = {
    "run_requests": (
        "run_id bigint, requested_at timestamp_ntz, tickers array<string>, start_month string, end_month string"
    ),
    "run_downloads": "run_id bigint, fetched_at timestamp_ntz",
    "quote_feed": f"run_id bigint, ticker string, trade_date date, {BAR_VALUES_DDL}, fetched_at timestamp_ntz",
    "quote_frames": f"run_id bigint, trade_date date, tickers array<string>, {_VALUE_ARRAYS_DDL}",
    "stacked_quotes": f"run_id bigint, row_no int, trade_date date, ticker string, {BAR_VALUES_DDL}",
    "instrument_records": "run_id bigint, ticker string, fetched_at timestamp_ntz, info_json string",
    "fallback_countries": "ticker string, country string",
    "bar_csv_lines": _LINE_SCHEMA,
    "instrument_csv_lines": _LINE_SCHEMA,
    "daily_bars": f"ticker string, trade_date date, {BAR_VALUES_DDL}",
    "instruments": "ticker string, short_name string, country string",
    "market_regions": "country string, region_name string, market_class string",
}

# Internal name -> published name, in published order. Dashboards depend on these spellings, including "Overnigt".
PUBLISHED_BAR_NAMES = {
    "ticker": "Ticker",
    "trade_date": "Date",
    "adj_close": "Adj_Close",
    "close_price": "Close",
    "high_price": "High",
    "low_price": "Low",
    "open_price": "Open",
    "volume": "Volume",
}
PUBLISHED_INSTRUMENT_NAMES = {
    "ticker": "Ticker",
    "short_name": "Name",
    "country": "Country",
}
PUBLISHED_RETURN_NAMES = {
    **PUBLISHED_INSTRUMENT_NAMES,
    "trade_date": "Date",
    "intraday": "IntradReturn",
    "overnight": "OvernigtReturn",
    "intraday_cumul": "IntradReturnCumul",
    "overnight_cumul": "OvernigtReturnCumul",
    "intraday_positive": "IntradReturnPositive",
    "overnight_positive": "OvernigtReturnPositive",
}
_PUBLISHED_NAMES: Mapping[str, str] = {**PUBLISHED_BAR_NAMES, **PUBLISHED_RETURN_NAMES}


def to_published(df: DataFrame) -> DataFrame:
    """Rename bar, instrument and return columns to their published names, leaving other columns unchanged."""
    return df.toDF(*(_PUBLISHED_NAMES.get(name, name) for name in df.columns))


def from_published(df: DataFrame) -> DataFrame:
    """Reverse `to_published`. Columns that already have internal names are unchanged."""
    internal_names = {published: name for name, published in _PUBLISHED_NAMES.items()}
    return df.toDF(*(internal_names.get(name, name) for name in df.columns))
