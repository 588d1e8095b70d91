"""Test stock split handling against hand-calculated values. Each bar has equal open and close prices."""

from datetime import timedelta

from afterbell.analytics.corporate_actions import (
    adjusted_bars,
    find_unadjusted_splits,
    compute_split_effect,
)
from tests.helpers import bar, approx_rows, day, collect_sorted_rows

FIRST_DATE = day("2020-01-01")
PRICES = {
    "two for one": [100] * 6 + [50.5] * 6,
    "three for two": [90] * 6 + [60] * 6,
    "reverse": [2] * 6 + [20] * 6,
    "beside a wrong price": [80, 80, 80, 800, 80, 80] + [20] * 6,
    "spike": [10] * 6 + [1000] + [10] * 6,
    "long spike": [10] * 6 + [1000] * 3 + [10] * 6,
    "crash": [100] * 6 + [18.3] * 6,
    "calm halving": [100] * 6 + [47] * 6,
    "lively halving": [100, 103] * 3 + [48.4, 50] * 3,
    "unconfirmed": [100] * 6 + [50] * 2,
    "after a break": [10] * 6 + [20] * 6,
}


def make_bars_df(table_of):
    def get_trade_date(ticker, index):
        return FIRST_DATE + timedelta(
            index + 700 * (ticker == "after a break" and index >= 6)
        )

    rows = [
        bar(ticker, get_trade_date(ticker, n), price, price)
        for ticker in PRICES
        for n, price in enumerate(PRICES[ticker])
    ]
    return table_of("daily_bars", rows)


def test_split_detection_requires_persistent_jump_by_common_ratio(table_of):
    result = collect_sorted_rows(
        find_unadjusted_splits(make_bars_df(table_of)),
        "ticker",
        "trade_date",
        "new_shares",
        "adjusted_overnight",
    )
    assert result == approx_rows(
        [
            ("beside a wrong price", FIRST_DATE + timedelta(6), 4.0, 1.0),
            ("lively halving", FIRST_DATE + timedelta(6), 2.0, 96.8 / 103),
            ("reverse", FIRST_DATE + timedelta(6), 0.1, 1.0),
            ("three for two", FIRST_DATE + timedelta(6), 1.5, 1.0),
            ("two for one", FIRST_DATE + timedelta(6), 2.0, 1.01),
        ]
    )


def test_split_adjusted_returns_preserve_real_losses(table_of):
    columns = "ticker", "split_count", "adjusted_overnight_cumul", "changes_winner"
    effects = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            compute_split_effect(make_bars_df(table_of)), *columns
        )
    }
    assert [
        effects[ticker]
        for ticker in (
            "two for one",
            "reverse",
            "three for two",
            "crash",
            "spike",
            "after a break",
        )
    ] == (
        approx_rows(
            [
                (1, 1.01, True),
                (1, 1.0, True),
                (1, 1.0, False),
                (0, 0.183, False),
                (0, 1.0, False),
                (0, 2.0, False),
            ]
        )
    )


def test_adjusted_bars_are_continuous_across_ticker_change_split_and_dividend(
    spark, table_of
):
    def make_history(ticker, day_offsets):
        rows = [
            bar(ticker, FIRST_DATE + timedelta(n), *[100 if n < 7 else 50] * 2)
            for n in day_offsets
        ]
        return [
            [*row[:6], row[6] * {0: 0.9, 1: 0}.get(n, 1), row[7]]
            for n, row in zip(day_offsets, rows)
        ]

    bars = table_of(
        "daily_bars",
        (
            make_history("OLD", range(9))
            + make_history("RENAMED", range(5, 12))
            + make_history("X", [0])
        )
        * 2,
    )
    groups = spark.createDataFrame(
        [("OLD", "OLD"), ("RENAMED", "OLD"), ("X", "X")], ["ticker", "group_ticker"]
    )
    columns = (
        "group_ticker",
        "trade_date",
        "source_ticker",
        "close_price",
        "volume",
        "split_factor",
    )
    assert collect_sorted_rows(adjusted_bars(bars, groups), *columns) == approx_rows(
        [
            ("OLD", FIRST_DATE, "OLD", 45.0, 200.0, 0.5),
            *(
                ("OLD", FIRST_DATE + timedelta(n), "OLD", 50.0, 200.0, 0.5)
                for n in range(2, 7)
            ),
            *(
                (
                    "OLD",
                    FIRST_DATE + timedelta(n),
                    "OLD" if n < 9 else "RENAMED",
                    50.0,
                    100.0,
                    1.0,
                )
                for n in range(7, 12)
            ),
            ("X", FIRST_DATE, "X", 90.0, 100.0, 1.0),
        ]
    )
