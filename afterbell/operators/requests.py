"""Parse and validate the tickers and months in run requests. Request text is treated as data, never as code."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    explode,
    when,
    year,
    zeroifnull,
)

from afterbell.functions.dates import parse_month_start

EARLIEST_YEAR = 1900


def to_ticker_df(spark: SparkSession, tickers: DataFrame | Iterable[str]) -> DataFrame:
    """Return the distinct, non-empty tickers from a list or from a DataFrame's `ticker` column."""
    if isinstance(tickers, str):
        raise TypeError("tickers must be a list or a DataFrame, not one string")
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            pa.table({"ticker": pa.array(list(tickers), pa.string())})
        )
    return tickers.select("ticker").filter(col("ticker") != "").distinct()


def get_requested_tickers(requests_df: DataFrame) -> DataFrame:
    """Return the distinct tickers requested across all runs."""
    return to_ticker_df(
        requests_df.sparkSession, requests_df.select(explode("tickers").alias("ticker"))
    )


def with_date_bounds(requests_df: DataFrame) -> DataFrame:
    """Add `start_date` and the exclusive `end_date`; each is null if its month is malformed."""
    return requests_df.withColumns(
        {
            "start_date": parse_month_start("start_month"),
            "end_date": parse_month_start("end_month"),
        }
    )


def explode_run_tickers(requests_df: DataFrame) -> DataFrame:
    """Explode `tickers` into one row per run and distinct ticker, keeping the run's other columns."""
    exploded_df = requests_df.withColumn("ticker", explode(array_distinct("tickers")))
    return exploded_df.drop("tickers").filter(col("ticker").isNotNull())


def _null_if_too_early(date_col: str) -> Column:
    return when(year(date_col) >= EARLIEST_YEAR, col(date_col))


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return each run's date bounds, ticker count and `status`: the first validation error, or 'ok'."""
    valid_tickers = F.filter("tickers", lambda ticker: ticker != "")
    start = col("start_date")
    end = col("end_date")
    has_missing_param = (
        col("tickers").isNull()
        | col("start_month").isNull()
        | col("end_month").isNull()
    )
    status = (
        when(has_missing_param, "missing_parameter")
        .when(start.isNull() | end.isNull(), "bad_month")
        .when(end <= start, "empty_range")
        .when(
            (array_size(valid_tickers) == 0)
            | (array_size(valid_tickers) < array_size("tickers")),
            "bad_tickers",
        )
        .otherwise("ok")
    )
    return (
        with_date_bounds(requests_df)
        .withColumns(
            {bound: _null_if_too_early(bound) for bound in ("start_date", "end_date")}
        )
        .select(
            "run_id",
            start,
            end,
            zeroifnull(array_size(array_distinct(valid_tickers))).alias("ticker_count"),
            status.alias("status"),
        )
    )
