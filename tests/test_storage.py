"""Test staging files, table storage and recovery from interrupted jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from afterbell.functions.dates import MonthRange
from afterbell.queries.inputs import QueryInputs
from afterbell.sources import scratch, staging
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse
from tests.helpers import day, get_executed_plan, collect_sorted_rows

PRICES_SPEC = TableSpec(
    "prices", "ticker string, on date, price double", ("ticker", "on"), "on"
)
KEY = ("ticker", "on")
STORED_ROWS = [
    ("007", day("2020-05-01"), 1.0),
    ("B", day("2021-05-01"), 2.0),
    ("B", day("2022-05-01"), 3.0),
]


@pytest.fixture
def prices(spark):
    return lambda rows: spark.createDataFrame(rows, PRICES_SPEC.columns)


def list_data_files(table: Table) -> set[str]:
    table_dir = Path(table.path.removeprefix("file:"))
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


EDGE_CASE_STRINGS = [
    'a,"b"',
    " a  b ",
    " ",
    "",
    None,
    "\\",
    '\\"',
    "#",
    "a\r\nb\rc\n",
    '"\0',
    "\ufeffx",
    "name",
    "null",
]


@given(
    st.lists(
        st.tuples(
            st.text(), st.none() | st.floats(allow_nan=False, allow_infinity=False)
        ),
        max_size=40,
    )
)
@example([(text, number) for text in EDGE_CASE_STRINGS for number in (1e-320, None)])
def test_strings_and_doubles_round_trip_through_staging(spark, warehouse, rows):
    df = spark.createDataFrame(rows, "name string, number double")
    assert collect_sorted_rows(
        warehouse.expose("rows", warehouse.stage("rows", df), df.schema)
    ) == collect_sorted_rows(df)


def test_reordered_header_raises(spark, warehouse):
    staging_dir = warehouse.stage(
        "rows", spark.createDataFrame([("x", "y")], "b string, a string")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.expose(
            "rows", staging_dir, StructType.fromDDL("a string, b string")
        ).collect()


def test_schema_inference_keeps_numeric_tickers_as_strings(spark, warehouse, prices):
    staging_dir = warehouse.stage("rows", prices(STORED_ROWS[:1]))
    assert (
        collect_sorted_rows(
            warehouse.expose(
                "rows",
                staging_dir,
                staging.infer_csv_schema(spark, staging_dir, ["ticker"]),
            )
        )
        == STORED_ROWS[:1]
    )


def test_drop_external_table_is_idempotent_and_keeps_files(spark, warehouse, prices):
    df = prices(STORED_ROWS)
    staging_dir = warehouse.stage("rows", df)
    warehouse.expose("rows", staging_dir, df.schema)
    for _ in range(2):
        warehouse.drop("rows_external")
    assert not spark.catalog.tableExists(warehouse.qualified("rows_external"))
    assert (
        collect_sorted_rows(staging.read_csv(spark, staging_dir, df.schema))
        == STORED_ROWS
    )


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines_by_run = {
        7: ["Ticker,Name,Country", "", *(f"T{n}, é {n} ," for n in range(300))],
        5_000_000_000: ["only"],
    }
    for run_id, lines in lines_by_run.items():
        (tmp_path / f"run_id={run_id}").mkdir()
        (tmp_path / f"run_id={run_id}" / "staged.csv").write_bytes(
            "\r\n".join(lines).encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        result = collect_sorted_rows(staging.read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert result == [
        (run_id, *line)
        for run_id, lines in lines_by_run.items()
        for line in enumerate(lines, 1)
    ]


def test_read_lines_rejects_multiple_files_per_run(spark, tmp_path):
    (tmp_path / "run_id=7").mkdir()
    for name in ("first.csv", "second.csv"):
        (tmp_path / "run_id=7" / name).write_text("Ticker,Name,Country")
    with pytest.raises(ValueError, match="run 7 has more than one file"):
        staging.read_lines(spark, str(tmp_path))


# Synthetic SQL injection and path traversal inputs, which must never reach a query or a path.
@pytest.mark.parametrize("name", ["a; DROP TABLE b", "../up", "", "a.b"])
def test_invalid_table_identifiers_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="identifier"):
        warehouse.table(TableSpec(name, "a int"))


def test_replace_leaves_no_stale_partitions_in_dynamic_overwrite_mode(
    spark, warehouse, prices
):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert (
            collect_sorted_rows(table.replace(prices(STORED_ROWS[:1])))
            == STORED_ROWS[:1]
        )
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert len(list_data_files(table)) == 1


def test_files_are_range_partitioned_and_sorted_by_ticker(spark, warehouse):
    df = spark.range(4000).selectExpr(
        "string(pmod(hash(id), 500)) AS ticker", "date'2020-01-01' AS on", "1d AS price"
    )
    table = warehouse.table(PRICES_SPEC)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.replace(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tickers_per_file = [
        pq.read_table(f"{table.path.removeprefix('file:')}/{name}")[
            "ticker"
        ].to_pylist()
        for name in list_data_files(table)
    ]
    tickers = [
        ticker for file_tickers in sorted(tickers_per_file) for ticker in file_tickers
    ]
    assert len(tickers_per_file) > 1 and tickers == sorted(tickers)


@pytest.mark.parametrize("grain", ["year", "month", "day"])
def test_month_range_read_prunes_partitions(spark, warehouse, prices, grain):
    table = Warehouse(
        spark, warehouse.namespace, warehouse.location, Layout(grain)
    ).table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    for name in list_data_files(table):
        if "=2021" not in name:
            Path(table.path.removeprefix("file:"), name).write_text(
                "spoiled on purpose, so that opening it fails"
            )
    df = table.read(MonthRange.parse("2021-03", "2022-01"))
    assert collect_sorted_rows(df) == STORED_ROWS[1:2]
    assert f"{grain}_partition" in get_executed_plan(df).split("PartitionFilters")[1]


@pytest.mark.parametrize("layout", [Layout(), Layout("month", shards=3)])
def test_upsert_rewrites_only_affected_partitions(spark, warehouse, prices, layout):
    table = Warehouse(spark, warehouse.namespace, warehouse.location, layout).table(
        PRICES_SPEC
    )
    table.replace(prices(STORED_ROWS))
    files_before = list_data_files(table)
    changes = [("B", day("2021-05-01"), 9.0), ("C", day("2023-01-01"), 4.0)]
    table.upsert(prices(changes), KEY)
    assert collect_sorted_rows(table.read()) == sorted(
        [STORED_ROWS[0], STORED_ROWS[2], *changes]
    )
    assert files_before & list_data_files(table) == {
        name for name in files_before if "=2021" not in name
    }


@pytest.mark.parametrize("layout", [Layout(), Layout("month", shards=3)])
def test_backfill_appends_files_and_only_updates_rewrite_partitions(
    spark, warehouse, prices, layout
):
    table = Warehouse(spark, warehouse.namespace, warehouse.location, layout).table(
        PRICES_SPEC
    )
    table.replace(prices(STORED_ROWS))
    files_before = list_data_files(table)
    changes = [
        ("B", day("2022-05-01"), 9.0),
        *(("NEW", day(f"{year}-05-01"), 4.0) for year in range(2019, 2023)),
    ]
    table.apply_changes(prices(changes), KEY, is_update=col("ticker") == "B")
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS[:2], *changes]
    assert files_before & list_data_files(table) == {
        name for name in files_before if "=2022" not in name
    }


def make_monthly_rows(spark, month_offsets):
    """Create a DataFrame with one trade date per month offset from January 2020."""
    offsets_df = spark.createDataFrame(
        [(offset,) for offset in month_offsets], "month int"
    )
    return offsets_df.selectExpr("add_months(date '2020-01-01', month) AS trade_date")


def test_partition_granularity_increases_with_table_size(spark):
    df = make_monthly_rows(spark, range(60))
    layouts = [Layout.fitting(size, df) for size in (1 << 20, 100 << 30, 100 << 40)]
    assert layouts == [Layout("year"), Layout("month"), Layout("month", shards=427)]


@pytest.mark.parametrize(
    "months, layout",
    [
        (range(480), Layout("year")),
        ([*range(60), *[60] * 60], Layout("month", shards=13)),
        ([None], Layout("year")),
        ([], Layout("year")),
    ],
    ids=["forty years", "half in one month", "no dates", "no rows"],
)
def test_layout_is_sized_for_largest_period(spark, months, layout):
    assert Layout.fitting(100 << 30, make_monthly_rows(spark, months)) == layout


@pytest.mark.parametrize("name", ["daily_bars", "quote_feed", "bar_csv_lines"])
def test_layout_sizing_finds_dates_in_every_bar_format(
    spark, sample_data, monkeypatch, name
):
    monkeypatch.setattr("afterbell.sources.layout.PARTITION_BYTES", 100)
    layout = QueryInputs(spark, sample_data).warehouse_for(name).layout
    assert layout.grain == "month" and layout.shards > 1


def test_deleting_last_row_empties_partition(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    table.upsert(prices([]), KEY, replacing=prices(STORED_ROWS[:2]))
    assert collect_sorted_rows(table.read()) == STORED_ROWS[2:]


def test_interrupted_partition_swap_recovers_without_data_loss(
    warehouse, prices, monkeypatch
):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    new_row = ("C", day("2021-06-01"), 4.0)

    def fail_after_moving_old_partition(self, source, target, backup):
        warehouse.files.move(target, backup)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_swap_in", fail_after_moving_old_partition)
        table.upsert(prices([new_row]), KEY)
    assert collect_sorted_rows(warehouse.table(PRICES_SPEC).read()) == [
        *STORED_ROWS,
        new_row,
    ]

    table.upsert(prices([]), KEY, replacing=prices([new_row]))
    assert (
        collect_sorted_rows(table.read()) == STORED_ROWS
    ), "a finished recovery must not be applied again"


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    snapshot_df = table.replace(prices(STORED_ROWS))
    failing_expr = when(F.year("on") == 2022, raise_error(lit("stop"))).otherwise(9.0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(prices(STORED_ROWS).withColumn("price", failing_expr))
    assert (
        collect_sorted_rows(warehouse.read("prices").select(*KEY, "price"))
        == collect_sorted_rows(warehouse.table(PRICES_SPEC).read())
        == STORED_ROWS
    )
    assert (
        collect_sorted_rows(table.replace(table.read().filter("ticker = 'B'")))
        == STORED_ROWS[1:]
    )
    assert collect_sorted_rows(snapshot_df) == STORED_ROWS


def test_cleanup_deletes_only_versions_from_current_run(warehouse, prices, monkeypatch):
    table = warehouse.table(PRICES_SPEC)
    version_dirs = []
    for version in range(4):
        table.replace(prices(STORED_ROWS))
        version_dirs.append(table.path)
        if version == 0:
            monkeypatch.setattr("afterbell.sources.tables._own_versions", set())
    assert [warehouse.files.exists(version_dir) for version_dir in version_dirs] == [
        True,
        False,
        True,
        True,
    ]


def test_correction_writes_partition_once(spark, warehouse, prices, monkeypatch):
    table = Warehouse(
        spark, warehouse.namespace, warehouse.location, Layout(shards=4)
    ).table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    written_row_counts = []
    original_writer = Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda self, df: written_row_counts.append(df.count())
        or original_writer(self, df),
    )
    table.apply_changes(
        prices([("B", day("2021-05-01"), 9.0)]), KEY, is_update=lit(True)
    )
    assert written_row_counts == [1]


def test_early_merge_failure_leaves_table_unchanged(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices(STORED_ROWS))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.merge(
            prices(STORED_ROWS),
            lambda existing_df: existing_df.withColumn(
                "price", raise_error(lit("stop")).cast("double")
            ),
        )
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_new_catalog_finds_existing_table_and_rejects_layout_mismatch(
    spark, warehouse, prices
):
    warehouse.table(PRICES_SPEC).replace(prices(STORED_ROWS))
    assert (
        collect_sorted_rows(
            Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
            .table(PRICES_SPEC)
            .read()
        )
        == STORED_ROWS
    )
    for layout in (Layout("month"), Layout(shards=2)):
        with pytest.raises(ValueError, match="not partitioned by"):
            Warehouse(spark, warehouse.namespace, warehouse.location, layout).table(
                PRICES_SPEC
            ).upsert(prices(STORED_ROWS), KEY)


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a cluster SparkSession, since the tests cannot start a real cluster."""
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_cluster_session({}))


def test_snapshot_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).split(":")[-1].strip("/")
    assert all(
        checkpoint_dir in path for path in scratch.snapshot(spark.range(3)).inputFiles()
    )


def test_broadcasts_only_below_size_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 1000)
    small_plan, large_plan = (
        get_executed_plan(
            spark.range(9).join(scratch.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (9, 999)
    )
    assert "BroadcastHashJoin" in small_plan and "Broadcast" not in large_plan
