"""Tests for batch job idempotency, failure recovery and consecutive runs."""

import json
import threading

import pytest

from afterbell.operators import returns
from afterbell.plans import publishing, refresh, specs, staged_loads, updates
from afterbell.schemas import to_published
from afterbell.sources.landed import read_input
from afterbell.sources.warehouse import Warehouse
from tests.helpers import NOON, bar, approx_rows, day, make_quote, collect_sorted_rows

DATES = ("2023-12-28", "2024-01-02", "2024-01-03", "2024-02-01")
STAGES = ["bars", "instruments", "returns"]


@pytest.fixture
def run_refresh(table_of):
    input_dfs = (
        table_of(
            "quote_feed",
            [
                make_quote(1, ticker, date, 10 + n, 12)
                for ticker in ("007", "B")
                for n, date in enumerate(DATES)
            ],
        ),
        table_of(
            "instrument_records",
            [[1, "007", NOON, json.dumps({"shortName": "Seven "})]],
        ),
        table_of("fallback_countries", [["007", "Peru"]]),
    )

    def run(warehouse, tickers=("007", "B", "NONE"), start="2023-01", **options):
        return refresh.refresh(
            warehouse, *input_dfs, tickers, start, "2025-01", **options
        )

    return run


def read_stage_tables(warehouse):
    return [collect_sorted_rows(warehouse.read(name)) for name in STAGES]


def test_narrower_refresh_removes_stale_rows(warehouse, run_refresh):
    assert run_refresh(warehouse) == STAGES
    assert run_refresh(warehouse, ["007"], "2024-01") == STAGES
    assert collect_sorted_rows(refresh.build_refresh_report(warehouse)) == [
        ("007", 3, 2, day("2024-01-02"), day("2024-02-01"))
    ]
    assert (
        collect_sorted_rows(warehouse.read("returns"), "Ticker", "Name", "Country")
        == [("007", "Seven ", "Peru")] * 2
    )
    assert warehouse.read("bars_external").count() == 3
    assert (
        warehouse.spark.table(
            refresh.get_view_name(warehouse, refresh.DAILY_RETURNS_VIEW)
        ).count()
        == 3
    )


def test_interrupted_refresh_resumes_only_incomplete_stages_in_new_catalog(
    spark, warehouse, run_refresh, monkeypatch
):
    assert run_refresh(warehouse, refresh_id="first", stop_after="bars") == ["bars"]
    with pytest.raises(RuntimeError, match="instruments"):
        refresh.build_refresh_report(warehouse)

    original_build_returns = refresh.build_returns

    def fail_after_partial_write(warehouse, **options):
        original_build_returns(warehouse, **options)
        table = warehouse.table(specs.RETURNS)
        table.replace(spark.createDataFrame(table.read().take(1), table.schema))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "build_returns", fail_after_partial_write)
        run_refresh(warehouse, refresh_id="first")

    restarted = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert run_refresh(restarted, refresh_id="first") == ["returns"]
    assert run_refresh(restarted, refresh_id="first") == []
    resumed_tables = read_stage_tables(restarted)
    assert run_refresh(restarted, refresh_id="second") == STAGES
    assert read_stage_tables(restarted) == resumed_tables


@pytest.mark.parametrize("failing", STAGES[:2])
def test_branches_run_concurrently_and_retry_skips_successful_branch(
    warehouse, run_refresh, monkeypatch, failing
):
    barrier = threading.Barrier(2, timeout=120)
    original_stage = refresh.stage_as_external

    def stage_after_barrier(warehouse, spec, *args):
        barrier.wait()
        if spec.name == failing:
            raise InterruptedError
        return original_stage(warehouse, spec, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "stage_as_external", stage_after_barrier)
        run_refresh(warehouse, refresh_id="first")
    assert not warehouse.table(specs.RETURNS).exists()
    assert run_refresh(warehouse, refresh_id="first") == [failing, "returns"]
    assert collect_sorted_rows(
        refresh.build_refresh_report(warehouse), "ticker", "return_rows"
    ) == [("007", 3), ("B", 3), ("NONE", 0)]


def test_rejects_invalid_parameters_before_writing(warehouse, run_refresh):
    with pytest.raises(ValueError, match="YYYY-MM"):
        run_refresh(warehouse, start="2023-1")
    with pytest.raises(ValueError, match="no stage"):
        run_refresh(warehouse, stop_after="prices")
    assert not warehouse.table(specs.BARS).exists()


def test_missing_ticker_leaves_instrument_table_unchanged(warehouse, table_of):
    refresh.load_instruments(warehouse, table_of("instruments", [["A", "Kept", None]]))
    with pytest.raises(ValueError, match="no Ticker"):
        refresh.load_instruments(
            warehouse,
            table_of("instruments", [["B", "Fine", None], ["", "Nameless", None]]),
        )
    assert collect_sorted_rows(warehouse.read("instruments")) == [("A", "Kept", None)]


def test_merge_quotes_is_idempotent_and_rerun_writes_no_files(warehouse, table_of):
    updates.init_bar_table(
        warehouse,
        table_of("daily_bars", [bar("A", date, 1, 2) for date in DATES[:3]] * 2),
    )
    quotes = [
        make_quote(1, "A", DATES[0], 9, 9, volume=None),
        make_quote(1, "A", DATES[1], 1, 2),
        *(make_quote(1, "A", date, 1, 3) for date in DATES[2:]),
    ]
    merged_rows = collect_sorted_rows(
        updates.merge_quotes(warehouse, table_of("quote_feed", quotes)),
        "trade_date",
        "close_price",
        "merge_action",
    )
    assert [row[1:] for row in merged_rows] == [
        (2.0, "unchanged"),
        (2.0, "unchanged"),
        (3.0, "updated"),
        (3.0, "inserted"),
    ]

    files = sorted(warehouse.read("bars").inputFiles())
    rerun_df = updates.merge_quotes(warehouse, table_of("quote_feed", quotes))
    assert collect_sorted_rows(
        rerun_df, "trade_date", "close_price", "merge_action"
    ) == [(*row[:2], "unchanged") for row in merged_rows]
    assert sorted(warehouse.read("bars").inputFiles()) == files


def test_corrected_close_is_stored_and_restates_next_overnight_return(
    warehouse, table_of
):
    updates.init_bar_table(
        warehouse, table_of("daily_bars", [bar("A", date, 2, 4) for date in DATES[:3]])
    )
    quotes = [
        make_quote(1, "A", DATES[0], 2, 8),
        make_quote(1, "A", DATES[2], 2, 4, volume=5.0),
        make_quote(1, "A", DATES[3], 7, 7),
    ]
    assert collect_sorted_rows(
        updates.apply_corrections(warehouse, table_of("quote_feed", quotes))
    ) == [
        ("A", day(DATES[0]), 2.0, 4.0, None, None),
        ("A", day(DATES[1]), 2.0, 2.0, 0.5, 0.25),
    ]
    stored_rows = collect_sorted_rows(warehouse.read("bars"), "Date", "Close", "Volume")
    assert [row[1:] for row in stored_rows] == [(8.0, 100.0), (4.0, 100.0), (4.0, 5.0)]


def test_merge_records_is_idempotent(spark, warehouse, awkward_data):
    instruments_df, records_df, fallback_df = (
        read_input(spark, awkward_data, name)
        for name in ("instruments", "instrument_records", "fallback_countries")
    )
    updates.init_instrument_table(warehouse, instruments_df)
    merged_rows = collect_sorted_rows(
        updates.merge_records(warehouse, records_df, fallback_df)
    )
    assert {row[-1] for row in merged_rows} == {"inserted", "updated", "unchanged"}
    assert collect_sorted_rows(
        updates.merge_records(warehouse, records_df, fallback_df)
    ) == [(*row[:-1], "unchanged") for row in merged_rows]


def test_monthly_appends_match_full_rebuild_without_rewriting_files(
    spark, warehouse, awkward_data
):
    bars_df, instruments_df = (
        read_input(spark, awkward_data, name) for name in ("daily_bars", "instruments")
    )

    def rebuild_returns(df):
        return to_published(
            returns.build_return_table(returns.deduplicate_bars(df), instruments_df)
        )

    table = warehouse.table(specs.RETURNS)
    updates.init_return_table(
        warehouse,
        returns.deduplicate_bars(bars_df.filter("trade_date < '2024-11-01'")),
        instruments_df,
    )
    old_files = set(table.read().inputFiles())
    updates.append_returns(
        warehouse,
        bars_df.filter("trade_date < '2024-12-01'"),
        instruments_df,
        "2024-11",
    )
    for _ in range(2):
        updates.append_returns(warehouse, bars_df, instruments_df, "2024-12")
    assert old_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == approx_rows(
        collect_sorted_rows(rebuild_returns(bars_df))
    )


def test_reprocessed_run_overwrites_only_its_own_rows(warehouse, table_of):
    requests = [[run_id, NOON, ["A"], "2023-01", "2025-01"] for run_id in (1, 2)]
    feed_df = table_of(
        "quote_feed",
        [make_quote(run_id, "A", date, 1, 2) for run_id in (1, 2) for date in DATES],
    )
    updates.overwrite_run_returns(
        warehouse, table_of("run_requests", requests), feed_df
    )
    result_df = updates.overwrite_run_returns(
        warehouse,
        table_of("run_requests", [[2, NOON, ["A"], "2024-01", "2024-02"]]),
        feed_df,
    )
    assert collect_sorted_rows(result_df.groupBy("run_id").count()) == [(1, 3), (2, 1)]


@pytest.mark.parametrize(
    ("table", "load", "rejects", "accepted_headers"),
    [
        ("bar_csv_lines", staged_loads.load_bar_files, "rejected_bar_lines", 3),
        (
            "instrument_csv_lines",
            staged_loads.load_instrument_files,
            "rejected_instrument_lines",
            1,
        ),
    ],
)
def test_every_staged_line_is_loaded_or_rejected(
    spark, warehouse, awkward_data, table, load, rejects, accepted_headers
):
    lines_df = read_input(spark, awkward_data, table)
    loaded_df = load(warehouse, lines_df)
    rejected_df = warehouse.read(rejects)
    assert (
        loaded_df.count() + rejected_df.count() + accepted_headers == lines_df.count()
    )
    assert (
        rejected_df.filter("reason IS NULL").isEmpty()
        and rejected_df.drop("reason").exceptAll(lines_df).isEmpty()
    )


def test_quarantine_deduplicates_bars_and_preserves_all_columns(warehouse, table_of):
    invalid_bar = bar("A", DATES[0], -1, 2, volume=-1.0)
    publishing.quarantine_bars(
        warehouse,
        table_of(
            "daily_bars",
            [invalid_bar, invalid_bar, bar("A", DATES[1], 1, 1, volume=0.0)],
        ),
    )
    assert collect_sorted_rows(warehouse.read("quarantined_bars")) == [
        (*invalid_bar, ["non_positive_price", "negative_volume"])
    ]
