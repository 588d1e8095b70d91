"""Edge-case tests for analytics reports, checked against hand-calculated values."""

import math
from datetime import timedelta

import pytest

from afterbell.analytics import (
    bar_quality,
    conditions,
    corporate_actions,
    distributions,
    periods,
    relations,
    summaries,
)
from afterbell.operators import returns
from afterbell.operators.consolidation import consolidate_quotes, get_download_times
from tests.helpers import (
    NOON,
    bar,
    approx_rows,
    day,
    make_days_from_log_returns,
    make_quote,
    collect_sorted_rows,
)


@pytest.fixture
def names(table_of):
    return table_of(
        "instruments",
        [
            ["A", None, "Peru"],
            ["A", None, "Peru"],
            ["B", None, "Peru"],
            ["C", None, None],
        ],
    )


@pytest.fixture
def days_of(table_of):
    return lambda *bars: returns.usable_days(
        table_of("daily_bars", [bar(*values) for values in bars])
    )


def test_overnight_return_uses_month_of_open_and_ytd_resets_each_year(days_of):
    prices = {
        "2023-11-30": (1, 10),
        "2023-12-01": (20, 10),
        "2024-01-02": (30, 60),
        "2024-03-01": (30, 90),
    }
    days_df = days_of(
        *(("A", trade_date, *open_close) for trade_date, open_close in prices.items()),
        ("A", "2024-03-04", 0, 1),
    )
    columns = (
        "month_start",
        "day_count",
        "overnight_growth",
        "intraday_ytd",
        "overnight_ytd",
    )
    assert collect_sorted_rows(
        periods.monthly_returns(days_df), *columns
    ) == approx_rows(
        [
            (day("2023-12-01"), 1, 2.0, 0.5, 2.0),
            (day("2024-01-01"), 1, 3.0, 2.0, 3.0),
            (day("2024-03-01"), 1, 0.5, 6.0, 1.5),
        ]
    )


def test_calendar_effects_cap_gaps_at_five_nights_and_count_flat_returns_as_gains(
    days_of,
):
    bar_rows = [
        ("A", "2024-01-05", 10, 10),
        ("A", "2024-01-08", 10, 10),
        ("A", "2024-01-15", 5, 10),
    ]
    effects_df = conditions.compute_calendar_effects(
        days_of(*bar_rows, ("A", "2024-02-05", 20, 10))
    )
    assert collect_sorted_rows(effects_df) == approx_rows(
        [(1, 3, 1, 1.0, 1.0, 1.0), (1, 5, 2, 1.25, 1.25, 0.5)]
    )


def test_paired_t_test_requires_twenty_days_and_nonzero_variance(spark):
    overnight_log_returns = {
        "short": [0.01, 0.03] * 9 + [0.02],
        "enough": [0.01, 0.03] * 10,
        "constant": [0.02] * 20,
    }
    days_df = make_days_from_log_returns(
        spark,
        {
            ticker: ([0.0] * len(values), values)
            for ticker, values in overnight_log_returns.items()
        },
    )
    assert collect_sorted_rows(
        relations.compute_paired_t_test(days_df),
        "ticker",
        "day_count",
        "t_stat",
        "verdict",
    ) == approx_rows(
        [
            ("constant", 20, None, "unclear"),
            ("enough", 20, 2 * math.sqrt(19), "overnight"),
        ]
    )


def test_betas_require_twenty_pairs_and_benchmark_with_nonzero_variance(spark):
    benchmark_returns = [0.01, -0.01] * 10
    asset_returns = [0.001 + 2 * x for x in benchmark_returns]
    log_returns = {
        "INDEX": ([0.0] * 20, benchmark_returns),
        "A": (benchmark_returns, asset_returns),
        "short": (benchmark_returns[:19], asset_returns[:19]),
    }
    days_df = make_days_from_log_returns(spark, log_returns)
    assert collect_sorted_rows(
        relations.compute_benchmark_betas(days_df, "INDEX")
    ) == approx_rows(
        [("A", "intraday", 20, None, None), ("A", "overnight", 20, 2.0, 0.252)]
    )
    assert relations.compute_benchmark_betas(days_df, "MISSING").isEmpty()


def test_tail_risk_uses_exact_tail_size_despite_ties(spark, names):
    overnight_log_returns = [
        math.log(ratio) for ratio in [0.5, 0.8, 0.8, 0.8, *[1.0] * 37]
    ]
    days_df = make_days_from_log_returns(
        spark, {"A": ([0.0] * 41, overnight_log_returns), "C": ([0.0], [-9.0])}
    )
    assert collect_sorted_rows(
        distributions.compute_tail_risk(days_df, names).filter(
            "component = 'overnight'"
        )
    ) == approx_rows(
        [("Peru", "overnight", 1, 41, 0.5, 0.5), ("Peru", "overnight", 5, 41, 0.8, 0.7)]
    )


def test_histogram_keeps_outliers_and_tickers_without_region(spark, days_of):
    regions_df = spark.createDataFrame(
        [("B", "South", "emerging")],
        "ticker string, region_name string, market_class string",
    )
    open_prices = [100, 100, 99.99, 1, 500]
    days_df = days_of(
        *(
            ("A", day("2024-01-01") + timedelta(n), price, 100)
            for n, price in enumerate(open_prices)
        )
    )
    histogram_df = distributions.compute_return_histogram(days_df, regions_df).filter(
        "component = 'overnight'"
    )
    assert collect_sorted_rows(
        histogram_df, "region_name", "bin_no", "cumulative_share"
    ) == [
        (None, -100, 0.25),
        (None, -1, 0.5),
        (None, 0, 0.75),
        (None, 100, 1.0),
    ]


def test_stale_open_flag_requires_twenty_days_and_at_least_half_stale(table_of):
    counts = {"half": (20, 10), "less": (20, 9), "short": (19, 19)}
    rows = [
        bar(ticker, day("2023-12-31") + timedelta(n), 10 if n <= stale_days else 11, 10)
        for ticker, (compared_days, stale_days) in counts.items()
        for n in range(compared_days + 1)
    ]
    assert collect_sorted_rows(
        bar_quality.count_stale_opens(table_of("daily_bars", rows))
    ) == [
        ("half", 2024, 20, 10, 0.5, True),
        ("less", 2024, 20, 9, 0.45, False),
        ("short", 2024, 19, 19, 1.0, False),
    ]


def test_overnight_premium_share_requires_positive_total_premium(spark, names):
    columns = (
        "day_count",
        "intraday_premium",
        "overnight_premium",
        "night_share_of_variance",
        "night_share_of_premium",
    )
    positive_premium_df = make_days_from_log_returns(
        spark, {"A": ([0.02], [0.05]), "B": ([0.0], [0.01])}
    )
    assert collect_sorted_rows(
        summaries.compute_premium_shares(positive_premium_df, names), *columns
    ) == approx_rows([(2, 2.52, 7.56, 0.8, 0.75)])
    negative_premium_df = make_days_from_log_returns(spark, {"A": ([-0.02], [0.01])})
    assert collect_sorted_rows(
        summaries.compute_premium_shares(negative_premium_df, names), *columns
    ) == approx_rows([(1, -5.04, 2.52, None, None)])


def test_spliced_history_prefers_smallest_ticker_on_overlapping_dates(spark, table_of):
    old_bars = [bar("OLD", "2024-01-01", 1, 10), bar("OLD", "2024-01-02", 99, 99)]
    new_bars = [bar("NEW", "2024-01-02", 20, 10), bar("NEW", "2024-01-03", 30, 90)]
    groups_df = spark.createDataFrame(
        [("OLD", "NEW"), ("NEW", "NEW")], "ticker string, group_ticker string"
    )
    assert collect_sorted_rows(
        corporate_actions.compute_spliced_totals(
            table_of("daily_bars", old_bars + new_bars), groups_df
        )
    ) == approx_rows([("NEW", 2, day("2024-01-02"), day("2024-01-03"), 1.5, 6.0)])


def test_staged_quote_uses_download_or_request_time_and_ranks_last_without_either(
    table_of,
):
    feed_df = table_of(
        "quote_feed", [make_quote(1, ticker, "2024-01-02", 1, 1) for ticker in "ABD"]
    )
    header = "Ticker,Date,Adj Close,Close,High,Low,Open,Volume"
    tickers_by_run = {2: "A", 3: "BC", 4: "D"}
    lines = [
        [run_id, *line]
        for run_id, tickers in tickers_by_run.items()
        for line in enumerate(
            [header, *(f"{ticker},2024-01-02{f',{run_id}' * 6}" for ticker in tickers)],
            1,
        )
    ]
    earlier = NOON - timedelta(hours=1)
    later = NOON + timedelta(hours=1)
    requests_df = table_of(
        "run_requests", [[2, later, None, None, None], [4, earlier, None, None, None]]
    )
    download_times_df = get_download_times(
        table_of("run_downloads", [[4, later]] * 2), requests_df
    )
    other_sources = (
        table_of("quote_frames", []),
        table_of("stacked_quotes", []),
        table_of("bar_csv_lines", lines),
    )
    assert collect_sorted_rows(
        consolidate_quotes(feed_df, *other_sources, download_times_df),
        "ticker",
        "close_price",
        "landed_as",
    ) == [
        ("A", 2, "csv"),
        ("B", 1, "feed"),
        ("C", 3, "csv"),
        ("D", 4, "csv"),
    ]
