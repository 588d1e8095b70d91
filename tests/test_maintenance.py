"""Tests that compaction and layout migration rewrite files while preserving rows and job state."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from afterbell.cli import main
from afterbell.plans import maintenance, refresh, schedule, specs, updates
from afterbell.schemas import to_published
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.layout import Layout
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse
from tests.helpers import bar, get_executed_plan, make_quote, collect_sorted_rows

TICKERS = [f"{number:03}" for number in range(12)]


@pytest.mark.parametrize(
    ("layout", "kind"), [(Layout(shards=2, buckets=4), "parquet"), (Layout(), "orc")]
)
def test_compacts_only_fragmented_partitions(
    warehouse, table_of, monkeypatch, layout, kind
):
    def make_bars_df(*dates):
        return table_of(
            "daily_bars",
            [bar(ticker, date, 10, 20) for date in dates for ticker in TICKERS],
        )

    warehouse.layout, warehouse.storage["bars"] = layout, Endpoint(kind)
    updates.init_bar_table(warehouse, make_bars_df("2023-12-28", "2024-01-03"))
    table = warehouse.table(specs.BARS)
    table.append(to_published(make_bars_df("2024-01-02")))
    rows_before = collect_sorted_rows(table.read())
    files_before = set(table.read().inputFiles())
    assert maintenance.compact_table(warehouse, specs.BARS, most_writes=2) == []

    plans, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda self, df: plans.append(get_executed_plan(df))
        or original_writer(self, df),
    )
    compacted = maintenance.compact(warehouse, most_writes=1)
    assert [path.partition("/")[0] for path in compacted["bars"]] == [
        "year_partition=2024-01-01"
    ] * layout.shards
    assert ("Exchange" in plans[0]) == (not layout.buckets)

    files_after = set(table.read().inputFiles())
    file_stats = maintenance.get_partition_file_stats(table).collect()
    assert collect_sorted_rows(table.read()) == rows_before and len(files_after) < len(
        files_before
    )
    assert not layout.buckets or len(files_after - files_before) == layout.buckets
    assert files_after & files_before == {
        file for file in files_before if "=2023-01-01" in file
    }
    assert {row.writes for row in file_stats} == {1} and sum(
        row.files for row in file_stats
    ) == len(files_after)


def test_updates_continue_after_interrupted_layout_migration(
    warehouse, table_of, monkeypatch
):
    def make_feed_df(run_id, *dates):
        return table_of(
            "quote_feed", [make_quote(run_id, "A", date, 1, 2) for date in dates]
        ).withColumn("lots", lit(run_id))

    reference_dfs = table_of("instrument_records", []), table_of(
        "fallback_countries", []
    )
    refresh.refresh(
        warehouse,
        make_feed_df(1, "2024-12-02", "2024-12-03"),
        *reference_dfs,
        ["A"],
        "2024-01",
        "2025-01",
    )
    schedule.prepare_updates(warehouse, ["A"], "2024-01")
    refresh_marker = warehouse.table(specs.BARS).note(refresh.RECEIPT)
    migration_args = Layout("month", shards=2, buckets=2), {"bars": Endpoint("orc")}

    write_attempts = []
    original_writer = Table._writer

    def fail_first_returns_write(self, df):
        write_attempts.append(name := self.name.partition(".")[2])
        if name == "returns" and write_attempts.count(name) == 1:
            raise OSError("stopped for the test")
        return original_writer(self, df)

    monkeypatch.setattr(Table, "_writer", fail_first_returns_write)
    with pytest.raises(OSError, match="stopped"):
        maintenance.rearrange(warehouse, *migration_args)
    assert collect_sorted_rows(warehouse.read("returns"), "IntradReturnCumul") == [
        (2.0,)
    ]
    migrated = maintenance.rearrange(warehouse, *migration_args)
    assert sorted(write_attempts) == [
        "bars",
        "instruments",
        "month_ends",
        "returns",
        "returns",
    ]

    bars_table = migrated.table(specs.BARS)
    assert bars_table.note(refresh.RECEIPT) == refresh_marker
    assert all(
        "/month_partition=" in file and file.endswith(".orc")
        for file in bars_table.read().inputFiles()
    )
    schedule.update(
        migrated, make_feed_df(2, "2025-01-02"), datetime(2025, 2, 2), specs.RETURNS
    )
    assert collect_sorted_rows(migrated.read("bars"), "lots") == [(1,), (1,), (2,)]
    assert collect_sorted_rows(migrated.read("returns"), "IntradReturnCumul") == [
        (2.0,),
        (4.0,),
    ]


def test_layout_migration_rejects_table_path_change(warehouse, tmp_path):
    with pytest.raises(ValueError, match="cannot change its path"):
        maintenance.rearrange(
            warehouse, Layout(), {"bars": Endpoint("orc", str(tmp_path / "elsewhere"))}
        )


def test_cli_runs_rearrange_and_compact(spark, warehouse, table_of, capsys):
    stored_rows = collect_sorted_rows(
        updates.init_bar_table(
            warehouse, table_of("daily_bars", [bar("A", "2024-01-02", 1, 2)])
        )
    )
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    main(
        [
            "rearrange",
            *warehouse_args,
            "--to-buckets",
            "2",
            "--to-store",
            "bars",
            "json",
        ],
        spark,
    )
    main(
        ["compact", *warehouse_args, "--buckets", "2", "--store", "bars", "json"], spark
    )
    assert capsys.readouterr().out == "bars: 0 partitions compacted\n"
    storage = {"bars": Endpoint("json")}
    restarted = Warehouse(
        spark,
        f"{warehouse.namespace}_again",
        warehouse.location,
        Layout(buckets=2),
        storage,
    )
    assert collect_sorted_rows(restarted.table(specs.BARS).read()) == stored_rows
