"""Test incremental updates of stored returns after changes to bars and instruments."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from afterbell.operators import returns
from afterbell.plans import schedule, specs, updates
from afterbell.schemas import from_published, to_published
from afterbell.sources.layout import Layout
from afterbell.sources.warehouse import Warehouse
from tests.helpers import NOON, bar, approx_rows, day, make_quote, collect_sorted_rows

DATES = ("2023-05-02", "2023-05-03", "2024-05-02", "2024-05-03")


@pytest.fixture
def sharded(spark, warehouse, table_of):
    warehouse = Warehouse(
        spark, warehouse.namespace, warehouse.location, Layout(shards=3)
    )
    bars = table_of(
        "daily_bars",
        [bar(ticker, trade_date, 10, 20) for ticker in "ABCDE" for trade_date in DATES],
    )
    instruments = table_of(
        "instruments", [[ticker, "Old", "Peru"] for ticker in "ABCD"]
    )
    updates.init_return_table(
        warehouse, *updates.init_input_tables(warehouse, bars, instruments)
    )
    return warehouse


@pytest.fixture
def update(sharded, table_of):
    def run_update(quotes=(), **info_by_ticker):
        records = table_of(
            "instrument_records",
            [
                [1, ticker, NOON, json.dumps(info)]
                for ticker, info in info_by_ticker.items()
            ],
        )
        feed = table_of("quote_feed", quotes)
        fallback = table_of("fallback_countries", [])
        return updates.update_tables(sharded, feed, records, fallback)

    return run_update


def assert_matches_full_rebuild(warehouse):
    bars, instruments = (
        from_published(warehouse.table(spec).read())
        for spec in (specs.BARS, specs.INSTRUMENTS)
    )
    expected = collect_sorted_rows(
        to_published(returns.build_return_table(bars, instruments))
    )
    assert collect_sorted_rows(warehouse.table(specs.RETURNS).read()) == approx_rows(
        expected
    )


def test_name_change_updates_all_ticker_rows_and_reads_only_its_shard(sharded, update):
    updated = update(
        B={"shortName": "Old"}, C={"country": "PERU"}, E={"shortName": "First"}
    )
    assert collect_sorted_rows(updated.filter("relabelled"), "Ticker", "Date") == [
        (t, day(trade_date)) for t in "CE" for trade_date in DATES[1:]
    ]

    target_shard = f"shard_of_3={sharded.read('bars').filter(col('Ticker') == 'A').first().shard_of_3}"
    table_dirs = [
        sharded.table(spec).path.removeprefix("file:")
        for spec in (specs.BARS, specs.RETURNS, specs.MONTH_ENDS)
    ]
    files = (
        file for table_dir in table_dirs for file in Path(table_dir).rglob("*.parquet")
    )
    other_shard_files = {
        file: file.read_bytes() for file in files if file.parent.name != target_shard
    }
    for file in other_shard_files:
        file.write_text("spoiled on purpose, so that opening it fails")
    update([make_quote(1, "A", DATES[1], 5, 0)], A={"shortName": "New"})
    for file, content in other_shard_files.items():
        file.write_bytes(content)
    assert len(other_shard_files) >= 6
    assert_matches_full_rebuild(sharded)
    assert (
        collect_sorted_rows(sharded.read("returns").filter("Ticker = 'A'"), "Name")
        == [("New",)] * 2
    )


def test_returns_are_unchanged_after_failed_merge_and_catch_up_on_next_update(
    sharded, update, monkeypatch
):
    returns_before = collect_sorted_rows(sharded.read("returns"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(updates, "merge_records", lambda *args: 1 / 0)
        update([make_quote(1, "A", DATES[2], 40, 20)])
    assert (
        sharded.read("bars").filter("Open = 40").count() == 1
        and collect_sorted_rows(sharded.read("returns")) == returns_before
    )
    files = set(update().inputFiles())
    assert_matches_full_rebuild(sharded)
    assert set(update().inputFiles()) <= files


def test_update_skips_quotes_fetched_before_watermark(warehouse, table_of):
    def make_fetched_quote(trade_date, fetched_at):
        return make_quote(
            1,
            "A",
            trade_date,
            1,
            2,
            minutes=(datetime.fromisoformat(fetched_at) - NOON) / timedelta(minutes=1),
        )

    schedule.start(
        warehouse, table_of("quote_feed", []), ["A"], "2024-01", datetime(2025, 2, 20)
    )
    stale_quote = make_fetched_quote("2024-05-02", "2024-06-01")
    late_quote = make_fetched_quote("2024-05-03", "2025-02-19")
    feed = table_of(
        "quote_feed",
        [stale_quote, late_quote, make_fetched_quote("2025-02-03", "2025-02-04")],
    )
    schedule.update(warehouse, feed, datetime(2025, 3, 2), lateness=timedelta(2))
    assert collect_sorted_rows(warehouse.read("bars"), "Date") == [
        (day("2024-05-03"),),
        (day("2025-02-03"),),
    ]
    schedule.update(warehouse, feed, datetime(2025, 3, 2), lateness=None)
    assert collect_sorted_rows(
        warehouse.read("dated_returns"), "IntradReturnCumul"
    ) == [(2.0,), (4.0,)]
