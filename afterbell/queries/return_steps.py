"""Individual transformations from stored bars to the return table, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, ln, zeroifnull

from afterbell.functions.ratios import intraday_ratio
from afterbell.operators import returns
from afterbell.operators.instruments import with_instrument
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import WITH_STORED
from afterbell.schemas import BAR_KEY, COMPONENTS, to_published


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the instrument name and country onto each bar, keeping bars with unknown tickers."""
    data = QueryInputs(spark, data_dir)
    return with_instrument(data.bars(), data.instruments())


ENRICH_LEFT_JOIN_SQL = f"""{WITH_STORED}
SELECT ticker, trade_date, open_price, close_price, short_name, country FROM bars LEFT JOIN names USING (ticker)"""


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date and close price of the ticker's previous bar to each bar."""
    return returns.with_previous_bar(QueryInputs(spark, data_dir).bars()).drop(
        "open_price"
    )


PREVIOUS_CLOSE_SQL = f"{WITH_STORED} SELECT ticker, trade_date, close_price, previous_date, previous_close FROM ratios"


def intraday_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's intraday ratio (close / open)."""
    return QueryInputs(spark, data_dir).bars().withColumn("intraday", intraday_ratio())


INTRADAY_RETURN_SQL = f"{WITH_STORED} SELECT ticker, trade_date, open_price, close_price, intraday FROM ratios"


def overnight_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's overnight ratio (open / previous close)."""
    ratios = returns.compute_daily_ratios(QueryInputs(spark, data_dir).bars())
    return ratios.select(*BAR_KEY, "previous_close", "open_price", "overnight")


OVERNIGHT_RETURN_SQL = f"{WITH_STORED} SELECT ticker, trade_date, previous_close, open_price, overnight FROM ratios"


def project_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bar's ratios, instrument name and country under their published column names, before filtering."""
    data = QueryInputs(spark, data_dir)
    enriched = with_instrument(
        returns.compute_daily_ratios(data.bars()), data.instruments()
    )
    return to_published(
        enriched.select("ticker", "short_name", "country", "trade_date", *COMPONENTS)
    )


PROJECT_RETURNS_SQL = f"""{WITH_STORED}
SELECT ticker AS Ticker, short_name AS Name, country AS Country, trade_date AS "Date", intraday AS IntradReturn,
       overnight AS OvernigtReturn
FROM ratios LEFT JOIN names USING (ticker)"""


def filter_null_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null overnight ratio, which are the input to compounding."""
    return QueryInputs(spark, data_dir).return_rows().select(*BAR_KEY, *COMPONENTS)


FILTER_NULL_OVERNIGHT_SQL = (
    f"{WITH_STORED} SELECT ticker, trade_date, intraday, overnight FROM return_rows"
)


def log_exp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log returns summed during compounding and each row's resulting growth factor."""
    log_returns = [ln(component).alias(f"log_{component}") for component in COMPONENTS]
    factor = exp(zeroifnull("log_intraday") + zeroifnull("log_overnight"))
    return (
        QueryInputs(spark, data_dir)
        .return_rows()
        .select(*BAR_KEY, *log_returns)
        .withColumn("factor", factor)
    )


LOG_EXP_SQL = f"""{WITH_STORED}
SELECT ticker, trade_date, ln(if(intraday > 0, intraday, NULL)) AS log_intraday,
       ln(if(overnight > 0, overnight, NULL)) AS log_overnight,
       if(intraday > 0, intraday, 1) * if(overnight > 0, overnight, 1) AS factor
FROM return_rows"""


def cumulative_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative intraday (open-to-close) return per instrument and date."""
    curves = returns.with_cumulative_returns(QueryInputs(spark, data_dir).return_rows())
    return curves.select(*BAR_KEY, "intraday", "intraday_cumul")


CUMULATIVE_INTRADAY_SQL = (
    f"{WITH_STORED} SELECT ticker, trade_date, intraday, intraday_cumul FROM compounded"
)


def cumulative_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative overnight (close-to-open) return per instrument and date."""
    curves = returns.with_cumulative_returns(QueryInputs(spark, data_dir).return_rows())
    return curves.select(*BAR_KEY, "overnight", "overnight_cumul")


CUMULATIVE_OVERNIGHT_SQL = f"{WITH_STORED} SELECT ticker, trade_date, overnight, overnight_cumul FROM compounded"


def positive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-negative intraday and overnight returns (ratio >= 1)."""
    return returns.with_gain_flags(filter_null_overnight(spark, data_dir))


POSITIVE_FLAGS_SQL = f"""{WITH_STORED}
SELECT ticker, trade_date, intraday, overnight, if(intraday >= 1, 1, 0) AS intraday_positive,
       if(overnight >= 1, 1, 0) AS overnight_positive
FROM return_rows"""
