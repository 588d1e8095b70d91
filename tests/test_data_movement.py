"""Tests for shuffle volume, write volume and per-task memory use. All test data is synthetic."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from afterbell.analytics import feed_quality, risk
from afterbell.operators import returns
from afterbell.plans import updates
from afterbell.plans.deliveries import load_delivery
from afterbell.queries import loading, updating
from afterbell.schemas import to_published
from afterbell.sources import layout, matching, scratch
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.layout import Layout
from afterbell.sources.tables import Table
from tests.awkward_market import write_market_data
from tests.helpers import (
    NOON,
    bar,
    day,
    get_executed_plan,
    make_quote,
    collect_sorted_rows,
)
from tests.test_buckets import find_shuffled_scans
from tests.test_restating import assert_matches_full_rebuild

DATES = ("2023-12-28", "2024-01-02", "2024-01-03")


@pytest.fixture
def written(no_broadcasts, monkeypatch) -> list[tuple[str, str]]:
    """Record the table name and physical plan of each table write during a test."""
    plans, original_arranged = [], Table._arranged

    def record_plan(table, *args):
        df = original_arranged(table, *args)
        plans.append(
            (
                table.name.partition(".")[2],
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return df

    monkeypatch.setattr(Table, "_arranged", record_plan)
    return plans


def list_data_files(directory: str) -> list[Path]:
    return list(Path(directory.removeprefix("file:")).rglob("part-*"))


def test_delivery_is_staged_compressed_and_shuffled_once(warehouse, table_of, written):
    warehouse.layout = Layout(buckets=3)
    first_df = table_of(
        "daily_bars",
        [bar(ticker, trade_date, 1, 2) for ticker in "AB" for trade_date in DATES[1:]]
        * 2,
    )
    second_df = table_of(
        "daily_bars", [bar("A", trade_date, 3, 4) for trade_date in DATES[:2]] * 2
    ).withColumn("lots", lit(7))
    for i, delivery_df in enumerate([first_df, second_df]):
        staging_dir = warehouse.stage(f"delivery_{i}", to_published(delivery_df))
        bars_df = load_delivery(warehouse, Endpoint("csv", staging_dir))
        assert {file.suffix for file in list_data_files(staging_dir)} == {".gz"}
    assert collect_sorted_rows(bars_df, "Ticker", "Open", "lots") == [
        ("A", 1, None),
        *[("A", 3, 7)] * 2,
        *[("B", 1, None)] * 2,
    ]
    shuffle_counts = [(name, plan.count("Exchange ")) for name, plan in written]
    *merge_shuffles, append_shuffles = shuffle_counts
    assert merge_shuffles == [
        ("bars", 1),
        ("delivered_bars", 1),
        ("delivered_changes", 0),
        ("bars", 0),
    ]
    assert append_shuffles == ("bars", 1) and ".bars_" not in written[-1][1]


def test_hot_keys_are_deduplicated_before_bucketing(spark, monkeypatch):
    monkeypatch.setattr(matching, "CROWD_ROWS", 10)
    skewed_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2)] * 50 + [("calm", 1), (None, 1)] * 2, "t string, n int"
    )
    input_counts = []

    def spy_distinct(df: DataFrame) -> DataFrame:
        input_counts.append(df.count())
        return df.distinct()

    deduplicated_df = matching.deduplicate_in_buckets(skewed_df, "t", 3, spy_distinct)
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 1),
        ("calm", 1),
        ("hot", 1),
        ("hot", 2),
    ] and input_counts == [102, 5]
    assert deduplicated_df.rdd.getNumPartitions() == 3


def test_rows_per_bucket_are_bounded():
    assert [
        Layout().bucketed_for(scale << 20, cores=12).buckets for scale in (3, 30, 300)
    ] == [12, 30, 300]


@pytest.mark.parametrize("broadcast_limit", [scratch.BROADCAST_LIMIT_BYTES, 0])
def test_bucketed_update_does_not_shuffle_stored_returns(
    warehouse, table_of, written, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    warehouse.layout = Layout(buckets=3)
    bars_df = table_of(
        "daily_bars",
        [bar(ticker, trade_date, 10, 20) for ticker in "ABC" for trade_date in DATES]
        * 2,
    )
    instruments_df = table_of(
        "instruments", [[ticker, "Old", "Peru"] for ticker in "ABC"]
    )
    updates.init_return_table(
        warehouse, *updates.init_input_tables(warehouse, bars_df, instruments_df)
    )
    assert dict(written)["bars"].count("Exchange ") == 1
    written.clear()
    feed_df = table_of(
        "quote_feed",
        [make_quote(1, "A", DATES[1], 5, 0), make_quote(1, "C", "2025-01-02", 1, 2)],
    )
    records_df = table_of(
        "instrument_records", [[1, "B", NOON, json.dumps({"shortName": "New"})]]
    )
    updated_df = updates.update_tables(
        warehouse, feed_df, records_df, table_of("fallback_countries", [])
    )

    first_plan_by_table = dict(reversed(written))
    assert first_plan_by_table["bar_changes"].count("Exchange ") == 1
    for plan in (
        first_plan_by_table["returns_changes"],
        first_plan_by_table["returns"],
        get_executed_plan(updated_df),
    ):
        assert not find_shuffled_scans(plan), plan
    assert collect_sorted_rows(updated_df.filter("relabelled"), "Ticker", "Date") == [
        ("B", day(trade_date)) for trade_date in DATES[1:]
    ]
    assert_matches_full_rebuild(warehouse)


def test_bucketed_full_join_matches_unbucketed(spark):
    left_df = spark.createDataFrame(
        [("A", 1, 5), ("A", 2, None), ("B", 1, 6)], "t string, n int, own int"
    )
    right_df = spark.createDataFrame(
        [("A", 2, "x"), ("A", 3, None), ("B", 1, None)], "t string, n int, y string"
    )
    unbucketed_df, bucketed_df = (
        matching.bucketed_full_join(left_df, right_df, ["t", "n"], num_buckets)
        for num_buckets in (0, 3)
    )
    assert (
        bucketed_df.dtypes == unbucketed_df.dtypes
        and collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df)
        and bucketed_df.count() == 4
    )


def max_aggregate_output_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the largest HashAggregate output row count, a proxy for its state size."""

    def iter_output_row_counts(node):
        if node.nodeName() == "HashAggregate":
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_output_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_output_row_counts(node.children().apply(i))

    df.collect()
    return max(
        iter_output_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_completeness_aggregates_per_date_block_not_per_quote(table_of):
    dates = [day("1970-01-01") + timedelta(n) for n in range(-320, 320)]
    first_run_rows = [
        make_quote(1, "A", trade_date, 1, 2, volume=None if n % 4 == 3 else 1.0)
        for n, trade_date in enumerate(dates)
    ]
    second_run_rows = [
        make_quote(2, "A", trade_date, 1, 2) for trade_date in dates[:40]
    ]
    report_df = feed_quality.compute_completeness(
        table_of("quote_feed", first_run_rows + second_run_rows * 2).coalesce(1)
    )
    assert max_aggregate_output_rows(report_df) == 11
    assert collect_sorted_rows(report_df) == [
        ("A", 720, 680, 2, 0, 0, 160, 160, 640, 150)
    ]


def test_streaks_aggregate_four_rows_per_ticker_regardless_of_streak_count(table_of):
    dates = [day("2020-01-01") + timedelta(n) for n in range(301)]
    bars_df = table_of(
        "daily_bars",
        [
            bar("A", trade_date, 10, 20 if n % 3 else 5)
            for n, trade_date in enumerate(dates)
        ],
    )
    report_df = risk.compute_streaks(returns.return_rows(bars_df))
    assert max_aggregate_output_rows(report_df) == 4
    assert collect_sorted_rows(report_df) == [
        ("A", "intraday", "down", 100, 1, dates[3], dates[3]),
        ("A", "intraday", "up", 100, 2, dates[1], dates[2]),
        ("A", "overnight", "down", 100, 2, dates[2], dates[3]),
        ("A", "overnight", "up", 100, 1, dates[1], dates[1]),
    ]


def test_landing_and_storage_text_formats_default_to_gzip(
    spark, awkward_data, tmp_path
):
    landing_endpoints = {
        "csv": Endpoint("csv", str(tmp_path / "csv"), {"sep": ";"}),
        "json": Endpoint("json", str(tmp_path / "json")),
        "plain": Endpoint("json", str(tmp_path / "plain"), {"Compression": "none"}),
    }
    storage_endpoints = {"returns": Endpoint("json", str(tmp_path / "returns"))}
    refreshed_df = loading.refresh_across_formats(
        spark, awkward_data, landing_endpoints, storage_endpoints
    )
    extensions = {
        name: {file.suffix for file in list_data_files(str(tmp_path / name))}
        for name in (*landing_endpoints, *storage_endpoints)
    }
    assert extensions == {
        "csv": {".gz"},
        "json": {".gz"},
        "plain": {".json"},
        "returns": {".gz"},
    }
    lines = b"".join(
        gzip.decompress(file.read_bytes())
        for file in list_data_files(storage_endpoints["returns"].path)
    ).splitlines()
    assert lines and sorted(
        (json.loads(line)["Ticker"],) for line in lines
    ) == collect_sorted_rows(refreshed_df, "Ticker")


def test_upsert_bucket_count_accounts_for_feed_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 20 * layout.ROW_BYTES)
    num_buckets = spark.sparkContext.defaultParallelism + 3
    feed_rows = [
        make_quote(1, f"T{i}", DATES[0], 1, 2) for i in range(20 * num_buckets - 1)
    ]
    data_dir = write_market_data(
        tmp_path, {"daily_bars": [bar("A", DATES[0], 1, 2)], "quote_feed": feed_rows}
    )
    partition_sizes = (
        updating.upsert_bars(spark, data_dir).rdd.glom().map(len).collect()
    )
    assert (
        len(partition_sizes) == num_buckets and sum(partition_sizes) == 20 * num_buckets
    )


def test_monthly_updates_do_not_shuffle_stored_bars_or_returns(
    spark, awkward_data, written
):
    updating.run_monthly_updates(spark, awkward_data)
    assert [name for name, _ in written].count("dated_returns_changes") == 2
    for name, plan in written:
        if name in ("bars", "bar_changes", "dated_returns", "dated_returns_changes"):
            assert all(
                "/tables/" not in scan or ".bar_changes_" in scan
                for scan in find_shuffled_scans(plan)
            ), plan
