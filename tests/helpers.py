"""Helpers for building test rows and inspecting results."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

NOON = datetime(2025, 1, 15, 12)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def bar(
    ticker: str,
    trade_date: str | date,
    open_: float,
    close: float,
    volume: float | None = 100.0,
) -> list:
    """Build a `daily_bars` row, deriving the remaining prices from the open and close."""
    trade_date = day(trade_date) if isinstance(trade_date, str) else trade_date
    return [
        ticker,
        trade_date,
        *map(float, (open_, max(open_, close), min(open_, close), close, close)),
        volume,
    ]


def make_quote(run_id: int, *values, minutes: float | None = None, **kwargs) -> list:
    """Build a `quote_feed` row. The fetch time increases with `run_id` unless `minutes` overrides it."""
    return [
        run_id,
        *bar(*values, **kwargs),
        NOON + timedelta(minutes=run_id if minutes is None else minutes),
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def approx_rows(rows: list[tuple]) -> list[tuple]:
    """Wrap the floats in expected rows with `pytest.approx` to tolerate rounding error."""
    return [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def make_days_from_log_returns(
    spark: SparkSession, log_returns: dict[str, tuple], start_date: str = "2020-01-01"
) -> DataFrame:
    """Build valid daily return rows on consecutive dates from each ticker's intraday and overnight log returns."""
    ticker_dfs = [
        pd.DataFrame({"log_intraday": intraday, "log_overnight": overnight}).assign(
            ticker=ticker,
            trade_date=[day(start_date) + timedelta(n) for n in range(len(intraday))],
        )
        for ticker, (intraday, overnight) in log_returns.items()
    ]
    return spark.createDataFrame(pd.concat(ticker_dfs)).selectExpr(
        "*", "exp(log_intraday) AS intraday", "exp(log_overnight) AS overnight"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
