"""Tests for reading and writing through caller-specified formats, catalogs and connectors."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from afterbell.functions.dates import MonthRange
from afterbell.operators.quotes import get_requested_bars
from afterbell.queries.loading import STOCK_RETURNS_SQL, stock_returns
from afterbell.schemas import INPUT_TABLES
from afterbell.sources.endpoints import Endpoint, read_sources
from afterbell.sources.landed import read_input
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming import market
from afterbell.streaming.landing import read_landing_stream
from tests.comparing import assert_tables_equal, run_sql
from tests.helpers import day, get_executed_plan, make_quote, collect_sorted_rows
from tests.test_storage import EDGE_CASE_STRINGS

FEED_SCHEMA = INPUT_TABLES["quote_feed"]
FORMAT_OPTIONS = {"csv": {"sep": ";"}, "json": {}, "orc": {"compression": "zlib"}}
NAMES_SPEC = TableSpec(
    "names", "ticker string, on date, name string", date_column="on", series="ticker"
)


@pytest.mark.parametrize("kind", FORMAT_OPTIONS)
def test_file_endpoint_round_trips_values_and_pushes_down_filters(
    spark, tmp_path, kind
):
    # Two timestamps one microsecond apart, inside New York's daylight saving gap.
    early, late = (datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (1, 2))
    rows = [
        make_quote(1, f"{text};", "2024-01-02", 1e-320, 0.1 + 0.2, volume=None)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        [*make_quote(2, "007", "2024-01-02", 1, 2)[:-1], early],
        [*make_quote(1, "007", "2024-01-02", 1, 3)[:-1], late],
    ]
    rows += [
        make_quote(1, "", "2024-01-02", 1, 1, volume=float("nan")),
        make_quote(1, "007", "2023-12-29", 1, 1),
    ]
    feed_df = spark.createDataFrame(rows, FEED_SCHEMA)
    landing = Endpoint(kind, str(tmp_path / "landing"), FORMAT_OPTIONS[kind])
    landing.write(feed_df.select(feed_df.columns[::-1]).coalesce(2))
    landed_df = landing.read(spark, FEED_SCHEMA)
    assert repr(collect_sorted_rows(landed_df)) == repr(collect_sorted_rows(feed_df))

    bars_df = get_requested_bars(
        landed_df, ["007", "B"], MonthRange.parse("2024-01", "2024-02")
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", get_executed_plan(bars_df)
    )[1]
    assert (
        "In(ticker, [007,B])" in pushed_filters
        and "GreaterThanOrEqual(trade_date,2024-01-01)" in pushed_filters
    )
    assert collect_sorted_rows(bars_df, "ticker", "close_price") == [("007", 3.0)]
    with pytest.raises(AnalysisException, match="already exists"):
        landing.write(feed_df)


def test_read_sources_unions_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Lot Size,TICKER\r\n5,007\r\n")
    (tmp_path / "b.json").write_text(
        json.dumps({"ticker": "B", "lot_size": 0.5, "venue": "X"})
    )
    (tmp_path / "nothing").mkdir()
    spark.sql("SELECT 'C' AS ticker").createOrReplaceTempView("listed_tickers")
    sources = {
        "files": Endpoint.parse(["csv", f"path={tmp_path}/a.csv"]),
        "lines": Endpoint("json", f"{tmp_path}/b.json"),
        "idle": Endpoint("orc", f"{tmp_path}/nothing"),
        "catalog": Endpoint.parse(["catalog", "table=listed_tickers"]),
    }
    combined_df = read_sources(
        spark, sources, "ticker string", extra=True, label="origin"
    )
    assert collect_sorted_rows(
        combined_df, "ticker", "Lot_Size", "venue", "origin"
    ) == [
        ("007", 5.0, None, "files"),
        ("B", 0.5, "X", "lines"),
        ("C", None, None, "catalog"),
    ]


def test_data_directory_supports_mixed_file_formats(spark, awkward_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="daily_bars"):
        stock_returns(spark, tmp_path)
    for name, file_format in {"daily_bars": "json", "instruments": "csv"}.items():
        Endpoint(file_format, f"{tmp_path}/{name}.{file_format}").write(
            read_input(spark, awkward_data, name)
        )
    assert_tables_equal(
        stock_returns(spark, tmp_path).toArrow(),
        run_sql(awkward_data, STOCK_RETURNS_SQL),
    )


def test_landing_stream_reads_csv(spark, warehouse, tmp_path):
    landing = Endpoint("csv", str(tmp_path / "landing"), FORMAT_OPTIONS["csv"])
    landing.write(
        spark.createDataFrame(
            [make_quote(run_id, "007", "2024-01-02", 1, run_id) for run_id in (1, 2)],
            FEED_SCHEMA,
        )
    )
    market.start_bar_upserts(
        warehouse, read_landing_stream(spark, landing, "quote_feed")
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("live_bars"), "ticker", "close_price"
    ) == [("007", 2.0)]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("kind", "text"), [("csv", "price\nn/a"), ("json", '{"price": 1')]
)
def test_malformed_record_raises_instead_of_returning_null(spark, tmp_path, kind, text):
    (tmp_path / "file").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        Endpoint(kind, str(tmp_path / "file")).read(spark, "price double").collect()


@pytest.mark.parametrize(
    ("kind", "layout"),
    [("csv", Layout()), ("json", Layout(buckets=2)), ("orc", Layout())],
)
def test_table_supports_atomic_replace_and_merge_in_each_format(
    spark, warehouse, tmp_path, kind, layout
):
    def open_table(namespace):
        storage = {
            "names": Endpoint(kind, str(tmp_path / "elsewhere"), FORMAT_OPTIONS[kind])
        }
        return Warehouse(spark, namespace, warehouse.location, layout, storage).table(
            NAMES_SPEC
        )

    def make_names_df(rows):
        return spark.createDataFrame(rows, NAMES_SPEC.columns).coalesce(2)

    old_rows = [
        (f"{index:03}", day(f"202{index % 2}-01-02"), text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    table = open_table(warehouse.namespace)
    snapshot_df = table.replace(make_names_df(old_rows))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            make_names_df(old_rows).withColumn(
                "name", expr("if(ticker = '007', raise_error('stop'), name)")
            )
        )
    assert (
        collect_sorted_rows(warehouse.read("names"), "ticker", "on", "name") == old_rows
    )
    table.replace(make_names_df(old_rows[:6]))
    changes = [
        (*old_rows[0][:2], None),
        ("NEW", day("2024-01-02"), None),
        ("NEW", day("2024-01-03"), ""),
    ]
    table.apply_changes(
        make_names_df(changes), ["ticker", "on"], col("ticker") == "000"
    )
    assert collect_sorted_rows(snapshot_df) == old_rows
    assert collect_sorted_rows(open_table(f"{warehouse.namespace}_again").read()) == [
        changes[0],
        *old_rows[1:6],
        *changes[1:],
    ]
    assert all(
        re.search(f"/elsewhere/.*{kind}$", file) for file in table.read().inputFiles()
    )

    warehouse.storage["names"] = Endpoint("parquet", str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match=f"is {kind}"):
        warehouse.table(NAMES_SPEC).read()


def test_custom_connector_is_configured_by_options_only(spark, tmp_path):
    class Ledger(DataSource, DataSourceReader, DataSourceWriter):
        """Fake hosted warehouse connector that overwrites its rows on commit, once all tasks have succeeded."""

        def schema(self):
            return "size int, ticker string"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self if overwrite else None

        def read(self, partition):
            return map(tuple, json.loads(Path(self.options["ledger"]).read_text()))

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = list(rows)
            return message

        def commit(self, messages):
            Path(self.options["ledger"]).write_text(
                json.dumps([row for message in messages for row in message.rows])
            )

    spark.dataSource.register(Ledger)
    # The key is a dummy credential.
    endpoint = Endpoint.parse(["Ledger", f"ledger={tmp_path}/rows", "key=not=secret"])
    endpoint.write(spark.sql("SELECT 1 AS size, '007' AS ticker"))
    assert collect_sorted_rows(endpoint.read(spark, "ticker string, size double")) == [
        ("007", 1.0)
    ]
    assert endpoint.options["key"] == "not=secret" and "secret" not in repr(endpoint)


def test_table_is_preserved_when_catalog_does_not_support_replace(spark, warehouse):
    table_name = warehouse.qualified("kept")
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(AnalysisException, match="REPLACE TABLE AS SELECT"):
        Endpoint(table=table_name).write(spark.range(2))
    assert spark.table(table_name).count() == 1


def test_user_defined_view_is_not_overwritten(spark, warehouse):
    view_name = warehouse.qualified("by_hand")
    spark.sql(f"CREATE VIEW {view_name} AS SELECT 7 AS id")
    with pytest.raises(AnalysisException, match="REPLACE TABLE AS SELECT"):
        Endpoint(table=view_name).write(spark.range(2))
    assert collect_sorted_rows(spark.table(view_name)) == [(7,)]


@pytest.mark.parametrize(
    "settings", [[], ["format=orc"], ["format=json"], ["format=csv", "sep=;"]]
)
def test_session_catalog_publishes_versions_atomically_through_view(
    spark, warehouse, settings
):
    target = Endpoint.parse(
        ["catalog", f"table=spark_catalog.{warehouse.namespace}.`names`", *settings]
    )
    texts = [*EDGE_CASE_STRINGS, "", None]
    old_rows = [
        (f"{index:03}", day("2024-01-02"), text) for index, text in enumerate(texts)
    ]
    names_df = spark.createDataFrame(old_rows, NAMES_SPEC.columns).coalesce(2)
    target.write(names_df)
    snapshot_df = target.read(spark, NAMES_SPEC.columns)

    with pytest.raises((PySparkException, Py4JJavaError)):
        target.write(
            names_df.withColumn(
                "name", expr("if(ticker = '007', raise_error('stop'), name)")
            )
        )
    assert collect_sorted_rows(target.read(spark, NAMES_SPEC.columns)) == old_rows

    target.write(
        names_df.filter("ticker = '001'").select("ticker", lit(5).alias("lot"))
    )
    assert (
        collect_sorted_rows(warehouse.read("names")) == [("001", 5)]
        and collect_sorted_rows(snapshot_df) == old_rows
    )
    table_types = sorted(
        table.tableType
        for table in spark.catalog.listTables(warehouse.namespace)
        if not table.isTemporary
    )
    assert table_types == ["MANAGED", "MANAGED", "VIEW"]
