"""End-to-end tests for the CLI."""

import pytest

from afterbell.cli import main
from afterbell.queries import catalog
from afterbell.queries.shared_sql import CURRENT_BARS, REQUESTED_TICKERS, returns_sql
from tests.comparing import assert_tables_equal, run_sql
from tests.helpers import approx_rows, collect_sorted_rows


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_query_writes_full_result_and_fails_if_output_exists(
    spark, awkward_data, tmp_path
):
    command = [
        "query",
        "average_returns",
        "--data-dir",
        str(awkward_data),
        "--output",
        str(tmp_path / "result"),
    ]
    main(command, spark)
    written_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
    assert written_rows == approx_rows(
        collect_sorted_rows(catalog()["average_returns"](spark, awkward_data))
    )
    with pytest.raises(Exception, match="already exists"):
        main(command, spark)


def test_refresh_then_update_matches_reference_sql(
    spark, awkward_data, warehouse, capsys
):
    common_args = [
        "--data-dir",
        str(awkward_data),
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    common_args += ["--grain", "month", "--shards", "2"]
    for _ in range(2):
        main(
            [
                "refresh",
                *common_args,
                "--start-month",
                "2020-01",
                "--end-month",
                "2025-01",
                "--refresh-id",
                "one",
            ],
            spark,
        )
    assert capsys.readouterr().out.splitlines() == [
        "built: bars, instruments, returns",
        "built: nothing, this refresh had finished",
    ]
    assert warehouse.read("returns").filter("Date >= '2025-01-01'").isEmpty()
    main(["update", *common_args, "--at", "2030-01-02T06:00"], spark)
    bars_sql = f"SELECT * FROM ({CURRENT_BARS}) WHERE ticker IN ({REQUESTED_TICKERS}) AND trade_date >= '2020-01-01'"
    expected = run_sql(
        awkward_data,
        f"WITH {returns_sql(bars_sql)} SELECT overnight_cumul FROM compounded",
    )
    assert_tables_equal(
        warehouse.read("returns")
        .selectExpr("OvernigtReturnCumul AS overnight_cumul")
        .toArrow(),
        expected,
    )


def test_load_ingests_csv_directory_and_reports_rejected_lines(
    spark, warehouse, tmp_path, capsys
):
    header = "Ticker,Date,Adj Close,Close,High,Low,Open,Volume"
    lines_by_dir = {
        "bars/run_id=1": [
            header,
            "A,2024-01-02,1,10,1,1,10,5",
            "A,2024-01-03,1,99,1,1,99,5",
            "A,2024-01-04,n/a",
        ],
        "bars/run_id=2": [header, "A,2024-01-03,1,15,1,1,12,5"],
        "bars/run_id=3": ["no header", "A,2024-01-03,1,77,1,1,77,5"],
        "instruments/run_id=1": ["Ticker,Name,Country", 'A,"Acme, Inc ",'],
    }
    for directory, lines in lines_by_dir.items():
        (tmp_path / directory).mkdir(parents=True)
        (tmp_path / directory / "staged.csv").write_text("\n".join(lines))
    input_args = [
        "--bar-files",
        str(tmp_path / "bars"),
        "--instrument-files",
        str(tmp_path / "instruments"),
    ]
    main(
        [
            "load",
            "--warehouse",
            warehouse.location,
            "--namespace",
            warehouse.namespace,
            *input_args,
        ],
        spark,
    )
    assert capsys.readouterr().out.splitlines() == [
        "rejected_bar_lines: 3",
        "rejected_instrument_lines: 0",
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read("returns"), "Name", "Country", "IntradReturn", "OvernigtReturn"
    )
    assert stored_rows == [("Acme, Inc ", None, 1.25, 1.2)]


def test_cli_options_configure_sources_tables_and_sinks(
    spark, awkward_data, warehouse, tmp_path, capsys
):
    header = "ticker;trade_date;open_price;close_price;high_price;low_price;adj_close;volume;run_id;fetched_at;Lot Size"
    quote_lines = [
        f"007;2024-01-0{n};10;20;20;10;20;5;1;2025-01-15 12:00:00;{n}" for n in (2, 3)
    ]
    (tmp_path / "quotes.csv").write_text("\n".join([header, *quote_lines]))
    bar_lines = [
        "Ticker,Date,Adj Close,Close,High,Low,Open,Volume,Venue",
        "B,2024-01-02,1,1,1,2,1,1,X",
    ]
    (tmp_path / "bars.csv").write_text("\n".join(bar_lines))
    common_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
        "--buckets",
        "2",
    ]
    common_args += ["--store", "bars", "orc"]
    io_args = [
        "--quotes",
        "csv",
        f"path={tmp_path}/quotes.csv",
        "sep=;",
        "--publish",
        "json",
        f"path={tmp_path}/export",
    ]
    month_args = ["--start-month", "2024-01", "--end-month", "2024-02"]
    main(
        [
            "refresh",
            "--data-dir",
            str(awkward_data),
            *common_args,
            *io_args,
            *month_args,
            "--tolerance",
            "0",
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/export"), "Ticker", "OvernigtReturn"
    ) == [("007", 0.5)]

    deliver_command = [
        "deliver",
        *common_args,
        "--bars",
        "csv",
        f"path={tmp_path}/bars.csv",
    ]
    with pytest.raises(ValueError, match="1 of 1 rows have high_below_low"):
        main([*deliver_command, "--tolerance", "0.5"], spark)
    main(deliver_command, spark)
    assert capsys.readouterr().out.endswith("Volume, Lot_Size, Venue\n")
    assert collect_sorted_rows(warehouse.read("bars"), "Lot_Size", "Venue") == [
        (None, "X"),
        (2, None),
        (3, None),
    ]
