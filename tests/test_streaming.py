"""Test the streaming jobs with late data, corrections, cross-batch duplicates and batch failures."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from afterbell.sources.layout import Layout
from afterbell.sources.tables import Table
from afterbell.streaming import market, monitoring
from afterbell.streaming.history import PERIOD_DAYS
from afterbell.streaming.landing import read_landing_stream
from tests.awkward_market import to_arrow_table
from tests.helpers import NOON, approx_rows, day, make_quote, collect_sorted_rows

MON = "2024-12-30"
TUE = "2024-12-31"
WED = "2025-01-01"


class LandingDirectory:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.folder.mkdir()

    def add(self, rows):
        pq.write_table(
            to_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self):
        return read_landing_stream(
            self.spark, str(self.folder), self.table, max_files_per_batch=1
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "quote_feed")


@pytest.fixture
def deliver(warehouse, feed, monkeypatch):
    """Return a function that writes quotes to the landing directory and runs a streaming query.

    With `fail=True`, the first attempt raises after writing, so the batch is replayed on restart.
    """
    original_rewrite = Table.rewrite

    def rewrite_then_fail(*args):
        original_rewrite(*args)
        raise InterruptedError

    def run_query(start_query, rows, fail=False):
        feed.add(rows)
        if fail:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "rewrite", rewrite_then_fail)
                start_query(warehouse, feed.stream()).awaitTermination()
        start_query(warehouse, feed.stream()).awaitTermination()

    return run_query


def test_bar_upserts_ignore_stale_and_incomplete_updates(warehouse, deliver):
    deliver(
        market.start_bar_upserts,
        [make_quote(5, "A", MON, 1, 5), make_quote(5, "A", WED, 1, 5)],
    )
    backfill_quote = make_quote(3, "A", TUE, 1, 3)
    deliver(
        market.start_bar_upserts,
        [
            make_quote(2, "A", MON, 1, 2),
            make_quote(8, "A", MON, 1, 8, volume=None),
            make_quote(7, "A", WED, 1, 7),
            backfill_quote,
        ],
        fail=True,
    )
    stored_bars = collect_sorted_rows(
        warehouse.read("live_bars"), "trade_date", "close_price", "run_id"
    )
    assert stored_bars == [(day(MON), 5.0, 5), (day(TUE), 3.0, 3), (day(WED), 7.0, 7)]


def test_running_returns_apply_backfills_and_drop_tickers_without_valid_returns(
    warehouse, deliver
):
    start_query = market.start_running_returns
    read_returns = partial(market.read_running_returns, warehouse)
    deliver(
        start_query,
        [
            make_quote(1, ticker, trade_date, 10, 20)
            for ticker in "ABC"
            for trade_date in (MON, WED)
        ],
    )
    assert collect_sorted_rows(read_returns()) == approx_rows(
        [(ticker, 1, day(WED), 2.0, 0.5) for ticker in "ABC"]
    )
    deliver(
        start_query,
        [
            make_quote(2, "A", TUE, 40, 10),
            make_quote(2, "B", MON, 10, 0),
            make_quote(0, "C", WED, 1, 1),
        ],
        fail=True,
    )
    assert collect_sorted_rows(read_returns()) == approx_rows(
        [("A", 2, day(WED), 0.5, 2.0), ("C", 1, day(WED), 2.0, 0.5)]
    )


def test_running_returns_rewrite_only_the_updated_ticker_shard(warehouse, deliver):
    def get_data_files():
        return set(warehouse.read("running_returns").inputFiles())

    warehouse.layout = Layout(shards=3)
    deliver(
        market.start_running_returns,
        [
            make_quote(1, ticker, trade_date, 10, 20)
            for ticker in "ABCDEFGH"
            for trade_date in (MON, TUE)
        ],
    )
    files_before = get_data_files()
    deliver(market.start_running_returns, [make_quote(2, "A", WED, 10, 20)])
    assert (
        len(files_before) >= 3
        and len({path.split("/")[-2] for path in get_data_files() ^ files_before}) == 1
    )
    assert collect_sorted_rows(
        warehouse.read("running_returns"), "ticker", "day_count"
    ) == list(zip("ABCDEFGH", [2] + [1] * 7))


def test_alerts_are_retracted_after_correction_or_backfill(warehouse, deliver):
    start_query = market.start_overnight_alerts
    alerts_table = warehouse.table(market.ALERTS)
    deliver(
        start_query,
        [
            make_quote(1, ticker, trade_date, price, price)
            for ticker in "AB"
            for trade_date, price in ((MON, 100), (WED, 106))
        ],
    )
    assert collect_sorted_rows(alerts_table.read()) == [
        (ticker, day(WED), day(MON), 1.06, "up") for ticker in "AB"
    ]
    deliver(
        start_query,
        [make_quote(2, "A", TUE, 95, 106), make_quote(2, "B", MON, 100, 105)],
        fail=True,
    )
    assert collect_sorted_rows(alerts_table.read()) == [
        ("A", day(TUE), day(MON), 0.95, "down")
    ]


def test_breadth_counts_corrected_bar_once_after_batch_replay(
    warehouse, deliver, table_of
):
    start_query = partial(
        market.start_country_breadth,
        instruments=table_of(
            "instruments", [["A", None, "Peru"], ["B", None, "Peru"]] * 2
        ),
    )
    deliver(
        start_query,
        [
            make_quote(1, "A", MON, 1e-9, 1e3),
            make_quote(1, "B", MON, 10, 10),
            make_quote(1, "B", WED, 1, 2),
        ],
        fail=True,
    )
    deliver(
        start_query,
        [
            make_quote(2, "A", MON, 10, 5),
            make_quote(2, "B", WED, 0, 2),
            make_quote(2, "UNKNOWN", MON, 1, 3),
        ],
        fail=True,
    )
    assert collect_sorted_rows(market.read_breadth(warehouse)) == [
        (None, day(MON), 1, 1, 0, 3.0),
        ("Peru", day(MON), 2, 1, 1, 0.75),
    ]


def test_breadth_mean_includes_outlier_and_loses_no_precision_after_correction(
    warehouse, deliver, table_of
):
    start_query = partial(
        market.start_country_breadth, instruments=table_of("instruments", [])
    )
    deliver(
        start_query,
        [make_quote(1, "A", MON, 1e-20, 1e10), make_quote(1, "B", MON, 10, 20)],
    )
    assert collect_sorted_rows(
        market.read_breadth(warehouse), "mean_intraday"
    ) == approx_rows([(5e29,)])
    deliver(start_query, [make_quote(2, "A", MON, 10, 10)])
    assert collect_sorted_rows(market.read_breadth(warehouse), "mean_intraday") == [
        (1.5,)
    ]


def test_appending_to_long_history_updates_state_for_one_period(warehouse, feed):
    trade_dates = [
        day("1970-01-01") + timedelta(n) for n in range(0, 20 * PERIOD_DAYS + 6, 2)
    ]
    for run_id, batch_dates in enumerate([trade_dates[:-1], trade_dates[-1:]]):
        feed.add(
            [
                make_quote(run_id, "A", trade_date, 1000, 1001)
                for trade_date in batch_dates
            ]
        )
        query = market.start_running_returns(warehouse, feed.stream())
        query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (21, 1)
    return_count = len(trade_dates) - 1
    expected = [
        ("A", return_count, trade_dates[-1], 1.001**return_count, 1.001**-return_count)
    ]
    assert collect_sorted_rows(market.read_running_returns(warehouse)) == approx_rows(
        expected
    )


def test_alert_uses_previous_close_across_period_boundary(warehouse, deliver):
    period_start = day("1970-01-01") + timedelta(39 * PERIOD_DAYS)
    deliver(
        market.start_overnight_alerts,
        [
            make_quote(1, "A", period_start, 110, 110),
            make_quote(1, "A", period_start - timedelta(7), 1, 100),
        ],
    )
    assert collect_sorted_rows(warehouse.table(market.ALERTS).read()) == [
        ("A", period_start, period_start - timedelta(7), 1.1, "up")
    ]


def test_feed_health_counts_cross_batch_duplicates_but_not_batch_replays(
    warehouse, deliver
):
    complete_quote = make_quote(1, "A", MON, 1, 2)
    incomplete_quote = make_quote(59, "A", MON, 1, 2, volume=None)
    deliver(
        monitoring.start_feed_health, [complete_quote, complete_quote, incomplete_quote]
    )
    deliver(
        monitoring.start_feed_health,
        [complete_quote, incomplete_quote, make_quote(60, "A", MON, 1, 2)],
        fail=True,
    )
    assert collect_sorted_rows(warehouse.table(monitoring.FEED_HEALTH).read()) == [
        (NOON, 5, 2, 1, 2),
        (NOON + timedelta(hours=1), 1, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    "lateness, first_hour_rows, state_rows", [(None, 2, 3), ("1 day", 1, 2)]
)
def test_feed_health_evicts_old_windows_only_when_lateness_is_set(
    warehouse, feed, lateness, first_hour_rows, state_rows
):
    first_quote = make_quote(1, "A", MON, 1, 2)
    latest_quote, out_of_order_quote = (
        make_quote(run_id, "A", MON, 1, 2, minutes=60 * hours)
        for run_id, hours in ((2, 72), (3, 60))
    )
    for rows in ([first_quote], [latest_quote], [first_quote, out_of_order_quote]):
        feed.add(rows)
        query = monitoring.start_feed_health(
            warehouse, feed.stream(), lateness=lateness
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == state_rows
    assert collect_sorted_rows(
        warehouse.table(monitoring.FEED_HEALTH).read(), "window_start", "landed_rows"
    ) == [
        (NOON, first_hour_rows),
        (NOON + timedelta(hours=60), 1),
        (NOON + timedelta(hours=72), 1),
    ]


def test_run_delays_are_reported_regardless_of_stream_arrival_order(
    spark, warehouse, feed, tmp_path
):
    requests = LandingDirectory(spark, tmp_path, "run_requests")
    query = monitoring.start_run_delays(
        warehouse, requests.stream(), feed.stream(), interval="100 milliseconds"
    )

    def process_and_collect_statuses():
        query.processAllAvailable()
        return collect_sorted_rows(
            warehouse.table(monitoring.RUN_DELAYS).read(),
            "run_id",
            "delay_seconds",
            "status",
        )

    try:
        feed.add(
            [make_quote(1, "A", MON, 1, 1, minutes=30), make_quote(9, "A", MON, 1, 1)]
        )
        assert process_and_collect_statuses() == []
        requests.add([[run_id, NOON, None, None, None] for run_id in (1, 2)])
        assert process_and_collect_statuses() == [
            (1, 1800, "on_time"),
            (2, None, "no_feed"),
        ]
        feed.add([make_quote(2, "A", MON, 1, 1, minutes=31)])
        assert process_and_collect_statuses() == [
            (1, 1800, "on_time"),
            (2, 1860, "late"),
        ]
    finally:
        query.stop()


def test_local_stream_uses_one_state_partition_per_core_and_preserves_session_config(
    spark, warehouse, feed
):
    feed.spark = spark.newSession()
    feed.spark.conf.unset("spark.sql.shuffle.partitions")
    feed.add([make_quote(1, "A", MON, 1, 1)])
    query = monitoring.start_feed_health(warehouse, feed.stream())
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert feed.spark.conf.get("spark.sql.shuffle.partitions", None) is None
