"""Test monthly updates and the backtest against hand-calculated values."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from afterbell.analytics.backtest import overnight_portfolio
from afterbell.plans import schedule, specs
from tests.helpers import NOON, bar, approx_rows, day, make_quote, collect_sorted_rows

REFRESH = datetime(2025, 2, 2, 6)
UPDATE = datetime(2025, 3, 2, 6)
LATER_OFFSET_MINUTES = (UPDATE - timedelta(1) - NOON) / timedelta(minutes=1)


def test_update_keeps_ticker_selection_and_skips_prior_year_partitions(
    warehouse, table_of
):
    dates = [
        "2019-12-30",
        "2023-05-02",
        "2023-05-03",
        "2024-12-30",
        "2025-01-02",
        "2025-01-03",
    ]
    initial_quotes = [
        make_quote(1, ticker, trade_date, 10, 20)
        for ticker in ("A", "B", "UNASKED")
        for trade_date in dates
    ]
    new_quote_values = [
        ("A", "2025-02-03", 40, 20),
        ("A", "2025-03-01", 1, 1),
        ("B", "2025-01-02", 10, 0),
        ("UNASKED", "2025-02-03", 1, 1),
    ]
    new_quotes = [
        make_quote(2, *values, minutes=LATER_OFFSET_MINUTES)
        for values in new_quote_values
    ]
    schedule.start(
        warehouse,
        table_of("quote_feed", initial_quotes + new_quotes),
        ["A", "B"],
        "2020-01",
        REFRESH,
    )

    tables = [warehouse.table(spec) for spec in (specs.BARS, specs.DATED_RETURNS)]
    prior_year_files = {
        file: file.read_bytes()
        for t in tables
        for file in Path(t.path.removeprefix("file:")).glob("*=202[34]*/*.parquet")
    }
    for file in prior_year_files:
        file.write_text("spoiled on purpose, so that opening it fails")
    for _ in range(2):
        schedule.update(warehouse, table_of("quote_feed", new_quotes), UPDATE)
    for file, content in prior_year_files.items():
        file.write_bytes(content)

    assert len(prior_year_files) >= 4
    assert collect_sorted_rows(
        tables[1].read().filter("Date >= '2024-01-01'")
    ) == approx_rows(
        [
            ("A", day("2024-12-30"), 2.0, 0.5, 4.0, 0.25, REFRESH.date()),
            ("A", day("2025-01-02"), 2.0, 0.5, 8.0, 0.125, REFRESH.date()),
            ("A", day("2025-01-03"), 2.0, 0.5, 16.0, 0.0625, REFRESH.date()),
            ("A", day("2025-02-03"), 0.5, 2.0, 8.0, 0.125, UPDATE.date()),
            ("B", day("2024-12-30"), 2.0, 0.5, 4.0, 0.25, REFRESH.date()),
            ("B", day("2025-01-02"), 0.0, 0.5, 4.0, 0.125, UPDATE.date()),
        ]
    )


def test_update_requires_prior_refresh(warehouse, table_of):
    with pytest.raises(RuntimeError, match="no refresh"):
        schedule.update(warehouse, table_of("quote_feed", []), UPDATE)


def test_backtest_has_no_lookahead_bias(table_of):
    open_prices = {
        "WINNER": {"01-02": 100, "01-03": 110, "01-04": 110, "02-01": 50},
        "IDLE": {"01-02": 100, "01-03": 101, "01-04": 101},
        "YOUNG": {"01-03": 100, "01-04": 200, "02-01": 300, "03-01": 150},
        "FLAT": {"01-02": 100, "01-03": 100, "01-04": 100, "05-01": 100},
    }
    bars = table_of(
        "daily_bars",
        [
            bar(ticker, f"2024-{month_day}", price, 100)
            for ticker in open_prices
            for month_day, price in open_prices[ticker].items()
        ],
    )
    assert collect_sorted_rows(
        overnight_portfolio(bars, cost_factor=1.0, lookback_months=2, least_nights=2)
    ) == approx_rows(
        [
            (day("2024-01-01"), 0, 0, 1.0, 1.0, 1.0),
            (day("2024-02-01"), 2, 2, 0.75, 0.75, 1.0),
            (day("2024-03-01"), 2, 1, 1.25, 0.9375, 1.0),
            (day("2024-04-01"), 1, 0, 1.0, 0.9375, 1.0),
            (day("2024-05-01"), 0, 0, 1.0, 0.9375, 1.0),
        ]
    )
