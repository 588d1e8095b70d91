"""Individual cleaning steps for landed quotes and records, for tracing where a row is changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterbell.functions.dates import MonthRange
from afterbell.operators import instruments, quotes
from afterbell.operators.requests import with_date_bounds
from afterbell.queries.inputs import END_MONTH, START_MONTH, QueryInputs
from afterbell.queries.shared_sql import (
    PARSED_RECORDS,
    INSTRUMENT_DIMENSION,
    FILLED_STACKED_ROWS,
    IN_MONTHS,
    IS_COMPLETE,
    LATEST_RECORDS,
    LATEST_FIRST,
    REQUESTED_BARS,
    REQUESTED_TICKERS,
    UNPIVOTED_FRAMES,
    VALUE_COLUMNS,
    parse_month_sql,
)


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's start and end months into date bounds."""
    bounded_requests = with_date_bounds(QueryInputs(spark, data_dir).requests())
    return bounded_requests.select(
        "run_id", "start_month", "start_date", "end_month", "end_date"
    )


MONTH_START_SQL = f"""
SELECT run_id, start_month, {parse_month_sql("start_month")} AS start_date, end_month,
       {parse_month_sql("end_month")} AS end_date
FROM run_requests"""


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter landed quotes to the tickers requested by any run."""
    data = QueryInputs(spark, data_dir)
    return quotes.filter_by_tickers(data.quotes(), data.tickers())


FILTER_TICKERS_SQL = f"SELECT * FROM quote_feed WHERE ticker IN ({REQUESTED_TICKERS})"


def filter_month_range(
    spark: SparkSession,
    data_dir: str,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Filter landed quotes from `start_month` (inclusive) to `end_month` (exclusive)."""
    return quotes.filter_by_months(
        QueryInputs(spark, data_dir).quotes(), MonthRange.parse(start_month, end_month)
    )


FILTER_MONTH_RANGE_SQL = f"SELECT * FROM quote_feed WHERE {IN_MONTHS}"


def scan_quotes(
    spark: SparkSession,
    data_dir: str,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Return the raw input to a refresh: quotes for the requested tickers within the month range."""
    return quotes.filter_by_months(
        filter_tickers(spark, data_dir), MonthRange.parse(start_month, end_month)
    )


SCAN_QUOTES_SQL = f"{FILTER_TICKERS_SQL} AND {IN_MONTHS}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop landed quotes that are missing any of the six value columns."""
    return quotes.filter_complete_quotes(QueryInputs(spark, data_dir).quotes())


DROP_INCOMPLETE_SQL = f"SELECT * FROM quote_feed WHERE {IS_COMPLETE}"


def clean_bars(
    spark: SparkSession,
    data_dir: str,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Return the cleaned bars that a refresh would store, without writing them."""
    data = QueryInputs(spark, data_dir)
    months = MonthRange.parse(start_month, end_month)
    return quotes.get_requested_bars(data.quotes(), data.tickers(), months)


CLEAN_BARS_SQL = f"SELECT ticker, trade_date, {VALUE_COLUMNS} FROM ({REQUESTED_BARS})"


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide download row into one row per ticker, keeping rows with missing values."""
    return quotes.unpivot_frames(QueryInputs(spark, data_dir).table("quote_frames"))


WIDE_TO_LONG_SQL = UNPIVOTED_FRAMES


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill dates in stacked downloads from the preceding date row, keeping all columns."""
    return quotes.fill_stacked_dates(
        QueryInputs(spark, data_dir).table("stacked_quotes")
    ).drop("was_filled")


FORWARD_FILL_SQL = f"SELECT * EXCLUDE (own_date) FROM ({FILLED_STACKED_ROWS})"


def forward_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stacked row's resolved date and whether it was forward-filled."""
    filled = quotes.fill_stacked_dates(
        QueryInputs(spark, data_dir).table("stacked_quotes")
    )
    return filled.select("run_id", "row_no", "ticker", "trade_date", "was_filled")


FORWARD_FILL_DATES_SQL = f"""
SELECT run_id, row_no, ticker, trade_date, own_date IS NULL AND trade_date IS NOT NULL AS was_filled
FROM ({FILLED_STACKED_ROWS})"""


def drop_helper_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stacked downloads to complete bars and drop the helper columns."""
    return quotes.unstack(QueryInputs(spark, data_dir).table("stacked_quotes"))


DROP_HELPER_COLUMNS_SQL = f"""
SELECT run_id, ticker, trade_date, {VALUE_COLUMNS} FROM ({FILLED_STACKED_ROWS}) WHERE trade_date IS NOT NULL AND {IS_COMPLETE}"""


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name and country from each distinct provider record, flagging whether it could be parsed."""
    return instruments.parse_records(QueryInputs(spark, data_dir).records()).distinct()


EXTRACT_METADATA_SQL = PARSED_RECORDS


def lookup_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each requested ticker to its latest raw provider record."""
    data = QueryInputs(spark, data_dir)
    latest_records = quotes.get_latest_download(
        data.records(), ["ticker"], ["info_json"]
    )
    return data.tickers().join(latest_records, "ticker", "left")


LOOKUP_INSTRUMENTS_SQL = f"""
SELECT ticker, fetched_at, run_id, info_json FROM ({REQUESTED_TICKERS}) LEFT JOIN instrument_records USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker {LATEST_FIRST}) = 1"""


def lookup_default_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each requested ticker to the manually maintained fallback country table."""
    data = QueryInputs(spark, data_dir)
    return instruments.with_fallback_country(data.tickers(), data.fallback())


LOOKUP_DEFAULT_COUNTRY_SQL = f"""
SELECT ticker, country AS fallback_country FROM ({REQUESTED_TICKERS}) LEFT JOIN fallback_countries USING (ticker)"""


def fill_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country of each ticker with a provider record, before and after applying the fallback table."""
    data = QueryInputs(spark, data_dir)
    latest_details = instruments.get_latest_details(data.records())
    countries = latest_details.select(
        "ticker", col("country").alias("provider_country"), "country"
    )
    return instruments.fill_countries(countries, data.fallback())


FILL_COUNTRY_SQL = f"""
SELECT ticker, answer.country AS provider_country, coalesce(answer.country, kept.country) AS country
FROM ({LATEST_RECORDS}) answer LEFT JOIN fallback_countries kept USING (ticker)"""


def instrument_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instrument dimension that a refresh would store, without writing it."""
    data = QueryInputs(spark, data_dir)
    return instruments.build_instrument_dimension(
        data.tickers(), data.records(), data.fallback()
    )


INSTRUMENT_DIMENSION_SQL = INSTRUMENT_DIMENSION
