"""Tests for schema evolution when providers add, drop or change columns. All deliveries are synthetic."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from afterbell.plans import refresh, schedule, specs
from afterbell.plans.deliveries import load_delivery
from afterbell.sources import columns
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.layout import TableSpec
from afterbell.sources.rules import RuleViolationError
from afterbell.sources.warehouse import Warehouse
from tests.helpers import day, get_executed_plan, make_quote, collect_sorted_rows

HEADER = "Ticker,Date,Adj Close,Close,High,Low,Open,Volume"
VALUES = "1,2,2,1,1,100"


@pytest.fixture
def deliver(warehouse, tmp_path):
    def load_csv_lines(*lines):
        file = tmp_path / f"{uuid.uuid4().hex}.csv"
        file.write_text("\n".join(lines))
        return load_delivery(warehouse, Endpoint("csv", str(file)))

    return load_csv_lines


def test_infers_narrowest_lossless_types(spark):
    samples_by_type = {
        "bigint": ["-7", "9007199254740993"],
        "double": ["1", "2.5E10"],
        "boolean": ["True", ""],
        "date": ["2024-02-29", None],
        "timestamp_ntz": ["2024-02-29", "2025-03-09 02:30:00.000001"],
        "timestamp": ["2025-03-09T02:30:00+01:00", None],
        "void": ["", None],
    }
    string_samples = [
        ["7", "007"],
        ["2024-02-29", "2023-02-29"],
        ["1", "true"],
        ["1,5", " 2"],
        ["1", "9" * 30],
    ]
    cases = [*samples_by_type.values(), *string_samples]
    df = spark.createDataFrame(
        list(zip(*cases)), ", ".join(f"c{n} string" for n in range(len(cases)))
    )
    assert [
        field.dataType.simpleString() for field in columns.infer_column_types(df)
    ] == [*samples_by_type, *["string"] * 5]


def test_sanitizes_column_names_and_merges_schemas():
    assert columns.sanitize_column_names([" Adj Close", "52w high (%)", "€"]) == [
        "Adj_Close",
        "column_52w_high",
        "column_3",
    ]
    with pytest.raises(ValueError, match="told apart"):
        columns.sanitize_column_names(["Adj Close", "adj_close"])
    existing, incoming = map(
        StructType.fromDDL,
        ("a int, b date, c void, d long", "e void, D float, c date, b int"),
    )
    assert columns.merged(existing, incoming) == StructType.fromDDL(
        "a int, b string, c date, d double, e void"
    )
    with pytest.raises(ValueError, match="both"):
        columns.merged(existing, StructType.fromDDL("a array<int>"))


def test_adds_columns_without_rewriting_existing_files(spark, warehouse, deliver):
    old_files = set(deliver(f"{HEADER},Note", f"007,2023-05-02,{VALUES},").inputFiles())
    assert "Note" in warehouse.read("bars").columns
    deliver(
        f"Stock Splits,{HEADER}",
        f"0.5,007,2024-05-02,{VALUES}",
        f"2,007,2024-05-03,{VALUES}",
    )
    reordered_lines = [
        ",".join(reversed(line.split(",")))
        for line in (f"{HEADER},note", f"007,2024-05-03,{VALUES},12")
    ]
    files = set(deliver(*reordered_lines).inputFiles())
    assert old_files < files == set(deliver(*reordered_lines).inputFiles())

    restarted = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    for bars_df in (warehouse.read("bars"), restarted.table(specs.BARS).read()):
        stored_rows = [
            row[1:]
            for row in collect_sorted_rows(
                bars_df, "Date", "Ticker", "Volume", "Stock_Splits", "Note"
            )
        ]
        assert stored_rows == [
            ("007", 100, None, None),
            ("007", 100, 0.5, None),
            ("007", 100, None, 12),
        ]


def test_loads_directory_with_mixed_headers_as_one_delivery(spark, warehouse, tmp_path):
    files = {
        "landed=2024-05-02/a.csv": f"{HEADER}\n007,2024-05-01,{VALUES}\n",
        "landed=2024-05-02/empty.csv": "",
        "landed=2024-05-03/b [1] 50%.csv": f"Stock Splits,{HEADER}\n2,007,2024-05-02,{VALUES}\n",
        "landed=2024-05-04/c.csv": f"{HEADER},stock splits,Venue\r\n007,2024-05-03,{VALUES},0.5,X\r\n",
        "landed=2024-05-04/d.csv": f"{HEADER}\nB,2024-05-03,{VALUES}\n",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(text.encode())
    landing = Endpoint("csv", str(tmp_path / "landing"))
    assert collect_sorted_rows(
        load_delivery(warehouse, landing),
        "Ticker",
        "landed",
        "Volume",
        "Stock_Splits",
        "Venue",
    ) == [
        ("007", day("2024-05-02"), 100, None, None),
        ("007", day("2024-05-03"), 100, 2.0, None),
        ("007", day("2024-05-04"), 100, 0.5, "X"),
        ("B", day("2024-05-04"), 100, None, None),
    ]
    plan = get_executed_plan(
        landing.read(spark, specs.BARS.columns, extra=True).filter("Ticker = 'B'")
    )
    assert plan.count("FileScan csv") == plan.count("EqualTo(Ticker,B)") == 3

    (tmp_path / "landing/landed=2024-05-04/e.csv").write_text(
        HEADER.replace("Volume", "Lots")
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['Volume'\]"):
        load_delivery(warehouse, landing)


def test_rejected_delivery_leaves_rows_and_schema_unchanged(warehouse, deliver):
    rows_before = collect_sorted_rows(deliver(HEADER, *[f"A,2024-05-02,{VALUES}"] * 2))
    with pytest.raises(RuleViolationError, match="same Ticker and Date"):
        deliver(f"{HEADER},New", f"B,2024-05-02,{VALUES},1", f"B,2024-05-02,{VALUES},2")
    with pytest.raises(RuleViolationError, match="no Ticker"):
        deliver(f"{HEADER},New", f",2024-05-02,{VALUES},1")
    with pytest.raises(ValueError, match=r"lacks the columns \['Volume'\]"):
        deliver(HEADER.replace("Volume", "New"), f"B,2024-05-02,{VALUES}")
    with pytest.raises(ValueError, match="in use"):
        deliver(f"{HEADER},open_price", f"B,2024-05-02,{VALUES},1")
    assert (
        len(rows_before) == 1
        and collect_sorted_rows(warehouse.table(specs.BARS).read()) == rows_before
    )


@pytest.mark.parametrize("kind", ["parquet", "json", "csv"])
def test_type_widening_preserves_values(spark, warehouse, kind):
    warehouse.storage["rows"] = Endpoint(kind)
    table = warehouse.table(TableSpec("rows", "ticker string"))
    table.replace(
        spark.sql("SELECT 'A' AS ticker, 3L AS lots"), StructType.fromDDL("lots long")
    )
    for select_list in ("'B' AS ticker, 'x' AS venue", "'C' AS ticker, 0.5d AS LOTS"):
        df = spark.sql(f"SELECT {select_list}")
        table.evolve(df.drop("ticker").schema)
        table.append(df)
    assert collect_sorted_rows(warehouse.read("rows")) == [
        ("A", 3.0, None),
        ("B", None, "x"),
        ("C", 0.5, None),
    ]


def test_provider_column_propagates_through_refresh_and_update(warehouse, table_of):
    def make_feed_df(run_id, *dates):
        return table_of(
            "quote_feed", [make_quote(run_id, "A", date, 1, 2) for date in dates]
        ).withColumn("lots", lit(run_id))

    initial_df = make_feed_df(1, "2024-12-02", "2024-12-03").union(
        make_feed_df(2, "2024-12-03")
    )
    reference_dfs = table_of("instrument_records", []), table_of(
        "fallback_countries", []
    )
    refresh.refresh(
        warehouse,
        initial_df,
        *reference_dfs,
        ["A"],
        "2024-01",
        "2025-01",
        carry=["lots"],
    )
    schedule.prepare_updates(warehouse, ["A"], "2024-01")
    incremental_df = make_feed_df(3, "2025-01-02").withColumn("venue", lit("X"))
    schedule.update(warehouse, incremental_df, datetime(2025, 2, 2), specs.RETURNS)
    assert collect_sorted_rows(warehouse.read("bars"), "lots", "venue") == [
        (1, None),
        (2, None),
        (3, "X"),
    ]
    assert collect_sorted_rows(
        warehouse.read("returns"), "lots", "IntradReturnCumul"
    ) == [(2, 2.0), (3, 4.0)]
