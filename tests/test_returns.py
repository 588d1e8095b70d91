"""Test the return table and its summaries against hand-calculated values."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from afterbell.analytics import corporate_actions, summaries
from afterbell.operators import returns
from tests.helpers import bar, approx_rows, day, collect_sorted_rows

BARS = [
    bar("AAA", "2020-01-30", 80, 100),
    bar("AAA", "2020-01-31", 125, 100),
    bar("AAA", "2020-02-03", 110, 110),
    bar("AAA", "2020-02-04", 110, 99),
    bar("^BBB", "2020-01-30", 50, 50),
    bar("^BBB", "2020-02-03", 40, 50),
    bar("^BBB", "2020-02-04", 45, 54),
    bar("0003.XX", "2020-01-31", 10, 10),
    bar("0003.XX", "2020-02-03", 12, 9),
    bar("SOLO", "2020-01-30", 5, 6),
]
INSTRUMENTS = [
    ["AAA", "Alpha Fund, Class 1", "Norway"],
    ["^BBB", "Beta Index", "Japan"],
    ["NOBARS", None, "Peru"],
]


@pytest.fixture
def rows(table_of):
    return returns.return_rows(table_of("daily_bars", BARS))


def test_return_table_ignores_duplicates_and_keeps_unmatched_tickers(table_of):
    bars = returns.deduplicate_bars(table_of("daily_bars", BARS[::-1] * 3))
    alpha, beta = map(tuple, INSTRUMENTS[:2])
    assert collect_sorted_rows(
        returns.build_return_table(bars, table_of("instruments", INSTRUMENTS * 2))
    ) == approx_rows(
        [
            ("0003.XX", None, None, day("2020-02-03"), 0.75, 1.2, 0.75, 1.2, 0, 1),
            (*alpha, day("2020-01-31"), 0.8, 1.25, 0.8, 1.25, 0, 1),
            (*alpha, day("2020-02-03"), 1.0, 1.1, 0.8, 1.375, 1, 1),
            (*alpha, day("2020-02-04"), 0.9, 1.0, 0.72, 1.375, 0, 1),
            (*beta, day("2020-02-03"), 1.25, 0.8, 1.25, 0.8, 1, 0),
            (*beta, day("2020-02-04"), 1.2, 0.9, 1.5, 0.72, 1, 0),
        ]
    )


def test_compounding_skips_zero_and_negative_prices(table_of):
    prices = {
        1: (10, 10),
        2: (0, 10),
        3: (20, 0),
        6: (10, 20),
        7: (10, -5),
        8: (10, 30),
    }
    bars = table_of(
        "daily_bars", [bar("X", f"2020-01-0{n}", *pair) for n, pair in prices.items()]
    )
    result = returns.build_return_table(bars, table_of("instruments", [])).drop(
        "ticker", "short_name", "country"
    )
    assert collect_sorted_rows(result) == approx_rows(
        [
            (day("2020-01-02"), None, 0.0, None, None, 0, 0),
            (day("2020-01-03"), 0.0, 2.0, None, 2.0, 0, 1),
            (day("2020-01-07"), -0.5, 0.5, None, 1.0, 0, 0),
            (day("2020-01-08"), 3.0, -2.0, 3.0, 1.0, 1, 0),
        ]
    )


def test_average_returns_and_gain_shares(rows):
    assert collect_sorted_rows(summaries.average_returns(rows)) == approx_rows(
        [("0003.XX", 1, 0.75, 1.2), ("AAA", 3, 0.9, 67 / 60), ("^BBB", 2, 1.225, 0.85)]
    )
    assert collect_sorted_rows(summaries.compute_gain_shares(rows)) == approx_rows(
        [
            ("0003.XX", 1, 0.0, 1.0, 0.0),
            ("AAA", 3, 1 / 3, 1.0, 1 / 3),
            ("^BBB", 2, 1.0, 0.0, 0.0),
        ]
    )
    assert collect_sorted_rows(summaries.average_returns(rows, by=[]), "day_count") == [
        (6,)
    ]


def test_divergence_flags_exceptions(rows):
    assert collect_sorted_rows(
        summaries.divergence(rows), "ticker", "gap", "is_exception"
    ) == approx_rows(
        [("0003.XX", 0.45, False), ("AAA", 0.655, False), ("^BBB", -0.78, True)]
    )


def test_region_comparison_weights_instruments_equally(spark, rows):
    ticker_regions = spark.createDataFrame(
        [("AAA", "West"), ("^BBB", "East"), ("0003.XX", "East")],
        ["ticker", "region_name"],
    )
    assert collect_sorted_rows(
        summaries.compare_regions(rows, ticker_regions)
    ) == approx_rows([("East", 2, 1.125, 0.96, 1), ("West", 1, 0.72, 1.375, 0)])


def test_split_detection_flags_persistent_jumps_and_ignores_bad_ticks(table_of):
    prices = {
        "SPLIT": [
            *[(90, 90)] * 5,
            (30.3, 31),
            *[(31, 31)] * 4,
            (310, 300),
            *[(300, 300)] * 4,
        ],
        "WRONG CLOSE": [*[(90, 90)] * 5, (90, 45), *[(90, 90)] * 5],
        "WRONG OPEN": [*[(90, 90)] * 5, (180, 90), *[(90, 90)] * 5],
        "CRASH": [*[(90, 90)] * 5, *[(52, 52)] * 5],
    }
    bars = [
        bar(ticker, f"2020-01-{n:02}", *pair)
        for ticker, pairs in prices.items()
        for n, pair in enumerate(pairs, 1)
    ]
    splits = corporate_actions.find_unadjusted_splits(table_of("daily_bars", bars))
    assert collect_sorted_rows(
        splits, "ticker", "trade_date", "new_shares", "adjusted_overnight"
    ) == approx_rows(
        [
            ("SPLIT", day("2020-01-06"), 3.0, 1.01),
            ("SPLIT", day("2020-01-11"), 0.1, 1.0),
        ]
    )


PRICE = st.floats(0.01, 1e5)


@given(
    st.lists(st.tuples(PRICE, PRICE), min_size=2, max_size=30), st.floats(0.001, 1000)
)
def test_return_components_multiply_to_price_change_at_any_scale(
    table_of, prices, scale
):
    bars = [
        bar(
            ticker,
            day("2020-01-01") + timedelta(n),
            open_price * factor,
            close_price * factor,
        )
        for ticker, factor in (("plain", 1), ("scaled", scale))
        for n, (open_price, close_price) in enumerate(prices)
    ]
    compounded = returns.with_cumulative_returns(
        returns.return_rows(table_of("daily_bars", bars))
    )
    result = collect_sorted_rows(
        compounded, "ticker", "trade_date", "intraday_cumul", "overnight_cumul"
    )
    price_ratios = [close_price / prices[0][1] for _, close_price in prices[1:]]
    assert [
        intraday * overnight for *_, intraday, overnight in result
    ] == pytest.approx(price_ratios * 2)
    assert [row[2] for row in result[: len(price_ratios)]] == pytest.approx(
        [row[2] for row in result[len(price_ratios) :]]
    )
