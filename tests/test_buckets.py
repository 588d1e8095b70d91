"""Tests that bucketed tables avoid shuffles and remain correct after merges and registration in a new catalog."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, year

from afterbell.plans import refresh, specs, updates
from afterbell.schemas import from_published
from afterbell.sources.layout import Layout
from afterbell.sources.matching import bucketed_left_join, replace_rows_by_key
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse
from tests.helpers import (
    bar,
    approx_rows,
    day,
    get_executed_plan,
    make_quote,
    collect_sorted_rows,
)

TICKERS = [f"{i:03}" for i in range(12)]
DATES = ("2024-01-03", "2023-12-28", "2024-01-02")
LAYOUT = Layout(shards=2, buckets=4)


@pytest.fixture
def bucketed(spark, warehouse, table_of):
    warehouse = Warehouse(spark, warehouse.namespace, warehouse.location, LAYOUT)
    bars_df = table_of(
        "daily_bars",
        [bar(ticker, trade_date, 10, 20) for trade_date in DATES for ticker in TICKERS],
    )
    updates.init_input_tables(
        warehouse,
        bars_df,
        table_of("instruments", [[ticker, "Name", None] for ticker in TICKERS]),
    )
    return warehouse


def test_returns_are_computed_and_written_without_any_shuffle(
    spark, bucketed, no_broadcasts, monkeypatch
):
    reopened_warehouse = Warehouse(
        spark, f"{bucketed.namespace}_again", bucketed.location, LAYOUT
    )
    for spec in (specs.BARS, specs.INSTRUMENTS):
        reopened_warehouse.table(spec).open()
    plans, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda self, df: plans.append(get_executed_plan(df))
        or original_writer(self, df),
    )
    returns_df = refresh.build_returns(reopened_warehouse, has_repeats=False)
    assert (
        "Exchange" not in plans[0]
        and plans[0].count("Bucketed: true") == 2
        and "Window" in plans[0]
    )
    expected = [
        (ticker, "Name", 0.5**num_nights) for ticker in TICKERS for num_nights in (2, 1)
    ]
    assert collect_sorted_rows(
        returns_df, "Ticker", "Name", "OvernigtReturnCumul"
    ) == approx_rows(expected)

    single_ticker_df = (
        reopened_warehouse.read("bars")
        .filter("Ticker = '007'")
        .groupBy("Ticker")
        .count()
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(
        single_ticker_df
    ) and collect_sorted_rows(single_ticker_df) == [("007", 3)]


def test_merge_preserves_bucketing_and_sort_order(spark, bucketed, table_of):
    feed_rows = [
        make_quote(1, "007", DATES[0], 1, 2),
        *(
            make_quote(1, f"NEW{n}", trade_date, 1, 2)
            for n in range(5)
            for trade_date in DATES[1:]
        ),
    ]
    updates.merge_quotes(bucketed, table_of("quote_feed", feed_rows))
    bars_df = from_published(bucketed.table(specs.BARS).read())
    bucket_by_ticker = dict(
        bars_df.select("ticker", pmod(F.hash("ticker"), lit(4))).collect()
    )
    for file in Path(bucketed.table(specs.BARS).path.removeprefix("file:")).rglob(
        "*.parquet"
    ):
        keys = list(
            zip(*pq.read_table(file, columns=["Ticker", "Date"]).to_pydict().values())
        )
        assert keys == sorted(keys)
        assert {bucket_by_ticker[ticker] for ticker, _ in keys} == {
            int(re.search(r"_(\d{5})\.", file.name)[1])
        }
    counts_df = bars_df.groupBy("ticker").count()
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        *((ticker, 3) for ticker in TICKERS),
        *((f"NEW{n}", 2) for n in range(5)),
    ]

    for layout in (Layout(shards=2), Layout(shards=2, buckets=8)):
        with pytest.raises(ValueError, match="in 4 buckets"):
            Warehouse(spark, bucketed.namespace, bucketed.location, layout).table(
                specs.BARS
            ).read()


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans in a physical plan that have an Exchange ancestor."""
    scans, exchange_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if exchange_depth is None or depth <= exchange_depth:
            exchange_depth = depth if "Exchange " in line else None
        elif "FileScan" in line:
            scans.append(line)
    return scans


def test_merge_shuffles_changes_but_not_stored_bars(
    bucketed, table_of, no_broadcasts, monkeypatch
):
    plans, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda self, df: plans.append(get_executed_plan(df))
        or original_writer(self, df),
    )
    files_before = set(bucketed.table(specs.BARS).read().inputFiles())
    feed_rows = [
        make_quote(1, "007", DATES[0], 1, 2),
        make_quote(1, "007", "2024-01-04", 3, 4),
        make_quote(1, "007", DATES[2], 10, 20),
    ]
    merged_df = updates.merge_quotes(bucketed, table_of("quote_feed", feed_rows))

    diff_plan, rewrite_plan = plans
    for plan in (diff_plan, rewrite_plan, get_executed_plan(merged_df)):
        assert "Bucketed: true" in plan and all(
            ".bar_changes_" in scan for scan in find_shuffled_scans(plan)
        ), plan
    assert find_shuffled_scans(rewrite_plan)
    assert collect_sorted_rows(merged_df.groupBy("merge_action").count()) == [
        ("inserted", 1),
        ("unchanged", 35),
        ("updated", 1),
    ]

    files_after = set(bucketed.table(specs.BARS).read().inputFiles())
    assert len({file.rpartition("/")[0] for file in files_before ^ files_after}) == 1
    assert len(files_after) == len(files_before)


def test_merge_reads_only_affected_partitions(bucketed):
    bars_table = bucketed.table(specs.BARS)
    ticker_by_shard = dict(
        bars_table.read().select(LAYOUT.shard_of("Ticker"), "Ticker").collect()
    )
    keys = [(ticker_by_shard[0], day(DATES[0])), (ticker_by_shard[1], day(DATES[1]))]
    pruned_df = bars_table.read_near(
        bucketed.spark.createDataFrame(keys, "Ticker string, Date date")
    )
    assert collect_sorted_rows(
        pruned_df.select(LAYOUT.shard_of("Ticker"), year("Date")).distinct()
    ) == [(0, 2024), (1, 2023)]
    assert "DataFilters: []" in get_executed_plan(
        pruned_df
    ) and "PartitionFilters: []" not in get_executed_plan(pruned_df)


@pytest.mark.parametrize("kept", ["true", "n < 0"])
def test_bucketed_left_join_and_replace_match_unbucketed(spark, kept):
    keys = [(ticker, n) for ticker in ("A", "a", "", None) for n in (1, 2, None)]
    left_df = spark.createDataFrame(
        [(i, *key) for i, key in enumerate(keys[3:] * 2)], "own int, t string, n int"
    )
    right_df = spark.createDataFrame(
        [(*key, None, str(key)) for key in keys[::2]],
        "t string, n int, x int, y string",
    )
    for join_inputs in (
        (left_df, right_df.filter(kept)),
        (left_df.filter(kept), right_df),
    ):
        unbucketed_df, bucketed_df = (
            bucketed_left_join(*join_inputs, ["t", "n"], num_buckets)
            for num_buckets in (0, 3)
        )
        assert bucketed_df.dtypes == unbucketed_df.dtypes and collect_sorted_rows(
            bucketed_df
        ) == collect_sorted_rows(unbucketed_df)
        stored_df, outdated_df, added_df = (
            join_inputs[0],
            join_inputs[1].union(join_inputs[1]),
            left_df.filter("own < 4"),
        )
        unbucketed_df, bucketed_df = (
            replace_rows_by_key(
                stored_df, outdated_df, added_df, ["t", "n"], num_buckets
            )
            for num_buckets in (0, 3)
        )
        assert bucketed_df.dtypes == unbucketed_df.dtypes and collect_sorted_rows(
            bucketed_df
        ) == collect_sorted_rows(unbucketed_df)


def test_bucket_count_depends_on_data_size_cores_and_shards():
    assert Layout().bucketed(1 << 20, cores=8).buckets == 8
    assert Layout("month", 3).bucketed(100 << 30, cores=8) == Layout("month", 3, 201)
    assert Layout("month", 427).bucketed(100 << 40, cores=4000).buckets == 427 * 234
    with pytest.raises(ValueError, match="multiple"):
        Layout(shards=3, buckets=4)
