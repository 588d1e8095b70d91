"""Tests for filtering, reshaping and cleaning quotes, and for building the instrument dimension."""

import json

import pytest

from afterbell.functions.dates import MonthRange
from afterbell.operators import instruments, quotes, returns
from afterbell.operators.requests import validate_requests
from tests.helpers import NOON, day, make_quote, collect_sorted_rows

NAN = float("nan")


@pytest.mark.parametrize(
    "month",
    ["2020-1", "2020-13", "2020-01-01", " 2020-01", "2020-01\n", "２０２０-01", None],
)
def test_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        MonthRange.parse(month, "2025-01")


def test_rejects_reversed_month_range():
    with pytest.raises(ValueError, match="before"):
        MonthRange.parse("2025-02", "2025-01")


def test_rejects_tickers_passed_as_single_string(table_of):
    with pytest.raises(TypeError):
        quotes.filter_by_tickers(table_of("quote_feed", []), "['A', 'B']")


def test_month_range_is_half_open_without_lookback(table_of):
    feed_df = table_of(
        "quote_feed",
        [
            make_quote(1, "A", trade_date, 1, 2)
            for trade_date in ("2020-01-31", "2020-02-01", "2020-02-03", "2020-03-01")
        ],
    )
    bars_df = quotes.get_requested_bars(
        feed_df, ["A", "A", "a", "", None], MonthRange.parse("2020-02", "2020-03")
    )
    assert collect_sorted_rows(bars_df, "trade_date") == [
        (day("2020-02-01"),),
        (day("2020-02-03"),),
    ]
    assert collect_sorted_rows(returns.return_rows(bars_df), "trade_date") == [
        (day("2020-02-03"),)
    ]
    assert quotes.filter_by_months(
        feed_df, MonthRange.parse("2020-02", "2020-02")
    ).isEmpty()


def test_keeps_latest_complete_quote_with_run_id_as_tiebreaker(table_of):
    feed_rows = [
        make_quote(9, "A", "2020-01-02", 1, 10, minutes=0),
        make_quote(2, "A", "2020-01-02", 1, 30, minutes=5),
        make_quote(3, "A", "2020-01-02", 1, 20, minutes=5),
        make_quote(4, "A", "2020-01-02", 1, 40, minutes=9, volume=NAN),
        make_quote(5, "A", "2020-01-03", 1, 50, volume=None),
    ]
    assert collect_sorted_rows(
        quotes.current_bars(table_of("quote_feed", feed_rows)), "run_id", "close_price"
    ) == [(3, 20.0)]


def test_unpivots_wide_field_ticker_columns(spark):
    columns = [
        f"{field}__{ticker}"
        for ticker in ("AAA", "0003.X`X")
        for field in ("Open", "Close", "Volume")
    ]
    wide_df = spark.createDataFrame(
        [
            (day("2020-01-30"), 80.0, 100.0, 1000.0, None, None, None),
            (day("2020-01-31"), 125.0, 100.0, 0.0, 10.0, 10.0, 500.0),
            (day("2020-02-03"), 110.0, 110.0, None, NAN, 9.0, 500.0),
        ],
        ["Date", *columns],
    )
    field_mapping = {"Open": "open_price", "Close": "close_price", "Volume": "volume"}
    long_df = quotes.unpivot_columns(wide_df, field_mapping)
    assert long_df.count() == 6
    assert collect_sorted_rows(
        quotes.filter_complete_quotes(long_df, list(field_mapping.values()))
    ) == [
        ("0003.X`X", day("2020-01-31"), 10.0, 10.0, 500.0),
        ("AAA", day("2020-01-30"), 80.0, 100.0, 1000.0),
        ("AAA", day("2020-01-31"), 125.0, 100.0, 0.0),
    ]
    with pytest.raises(ValueError, match="no column"):
        quotes.unpivot_columns(wide_df, {"High": "high_price"})


def test_short_value_array_drops_only_tickers_without_values(table_of):
    frames_df = table_of(
        "quote_frames", [[1, day("2020-01-02"), ["A", "B"], *[[1.0, 2.0]] * 5, [7.0]]]
    )
    assert collect_sorted_rows(
        quotes.filter_complete_quotes(quotes.unpivot_frames(frames_df)),
        "ticker",
        "volume",
    ) == [("A", 7.0)]


def test_request_status_reports_first_validation_error(table_of):
    cases = [
        (["A", "A", "a"], "2020-01", "2020-02", 2, "ok"),
        (None, "junk", "2020-02", 0, "missing_parameter"),
        ([], "1899-12", "2020-02", 0, "bad_month"),
        ([None], "2020-02", "2020-02", 0, "empty_range"),
        (["A", ""], "2020-01", "2020-02", 1, "bad_tickers"),
        ([], "2020-01", "2020-02", 0, "bad_tickers"),
    ]
    requests_df = table_of(
        "run_requests", [[run_id, NOON, *case[:3]] for run_id, case in enumerate(cases)]
    )
    assert collect_sorted_rows(
        validate_requests(requests_df), "run_id", "ticker_count", "status"
    ) == [(run_id, *case[3:]) for run_id, case in enumerate(cases)]


def test_provider_country_overrides_fallback_even_when_empty(table_of):
    responses = {
        "AAA": {"shortName": "Alpha Fund, Class 1", "country": "Norway"},
        "^BBB": {"shortName": "Beta Index"},
        "EMPTY": {"shortName": "", "country": ""},
        "SOLO": {},
    }
    records = [
        [2, ticker, NOON, json.dumps(response)]
        for ticker, response in responses.items()
    ]
    records.append([1, "SOLO", NOON, json.dumps({"shortName": "Outdated"})])
    fallback_rows = [
        ["AAA", "Chile"],
        ["^BBB", "Japan"],
        ["EMPTY", "Chile"],
        ["NOBARS", "Peru"],
        ["solo", "Chile"],
    ]
    dimension_df = instruments.build_instrument_dimension(
        [*responses, "AAA", "NOBARS"],
        table_of("instrument_records", records),
        table_of("fallback_countries", fallback_rows),
    )
    assert collect_sorted_rows(dimension_df) == [
        ("AAA", "Alpha Fund, Class 1", "Norway"),
        ("EMPTY", None, None),
        ("NOBARS", None, "Peru"),
        ("SOLO", None, None),
        ("^BBB", "Beta Index", "Japan"),
    ]
