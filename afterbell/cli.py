"""Command-line interface for `spark-submit` and schedulers."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics.bar_quality import build_bar_quality_rules
from afterbell.operators.quotes import filter_by_tickers
from afterbell.plans import (
    deliveries,
    maintenance,
    publishing,
    refresh,
    schedule,
    specs,
    staged_loads,
    updates,
)
from afterbell.queries import catalog
from afterbell.queries.inputs import QueryInputs
from afterbell.schemas import INPUT_TABLES
from afterbell.session import build_session
from afterbell.sources.endpoints import Endpoint, read_sources
from afterbell.sources.landed import find_input_source
from afterbell.sources.layout import GRAINS, Layout
from afterbell.sources.rules import ValidationRule
from afterbell.sources.warehouse import Warehouse


def _storage(store_args: Sequence[Sequence[str]]) -> dict[str, Endpoint]:
    return {
        table: Endpoint.parse(endpoint_args) for table, *endpoint_args in store_args
    }


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    layout = Layout(options.grain, options.shards, options.buckets)
    return Warehouse(
        spark, options.namespace, options.warehouse, layout, _storage(options.store)
    )


def _read_quotes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    sources = [*map(Endpoint.parse, options.quotes)] or [
        find_input_source(spark, options.data_dir, "quote_feed")
    ]
    sources_by_name = {f"{index}": source for index, source in enumerate(sources)}
    return read_sources(
        spark, sources_by_name, INPUT_TABLES["quote_feed"], extra=options.extra_columns
    )


def _rules(options: argparse.Namespace) -> list[ValidationRule]:
    return (
        [] if options.tolerance is None else build_bar_quality_rules(options.tolerance)
    )


def _publish(warehouse: Warehouse, targets: Sequence[Endpoint]) -> None:
    for target in targets:
        publishing.export_returns(warehouse, target)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = QueryInputs(spark, options.data_dir)
    warehouse = _build_warehouse(spark, options)
    tickers = options.tickers or inputs.tickers()
    targets = [*map(Endpoint.parse, options.publish)]
    source_dfs = _read_quotes(spark, options), inputs.records(), inputs.fallback()
    month_range = options.start_month, options.end_month
    built_tables = refresh.refresh(
        warehouse,
        *source_dfs,
        tickers,
        *month_range,
        options.refresh_id,
        rules=_rules(options),
    )
    schedule.prepare_updates(warehouse, tickers, options.start_month)
    _publish(warehouse, targets)
    print(f"built: {', '.join(built_tables) or 'nothing, this refresh had finished'}")


def _run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = QueryInputs(spark, options.data_dir)
    warehouse = _build_warehouse(spark, options)
    quotes_df = _read_quotes(spark, options)
    targets = [*map(Endpoint.parse, options.publish)]
    records_df = filter_by_tickers(
        inputs.records(), schedule.read_selected_tickers(warehouse)
    )
    updates.merge_records(warehouse, records_df, inputs.fallback())
    run_time = options.at or datetime.now(UTC).replace(tzinfo=None)
    schedule.update(
        warehouse, quotes_df, run_time, specs.RETURNS, timedelta(options.late_days)
    )
    _publish(warehouse, targets)


def _run_deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    bars_df = deliveries.load_delivery(
        _build_warehouse(spark, options), Endpoint.parse(options.bars), _rules(options)
    )
    print(f"columns: {', '.join(bars_df.columns)}")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    staged_loads.refresh_from_files(
        warehouse, options.bar_files, options.instrument_files
    )
    for spec in (specs.REJECTED_BAR_LINES, specs.REJECTED_INSTRUMENT_LINES):
        print(f"{spec.name}: {warehouse.read(spec.name).count()}")


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    for table, partitions in maintenance.compact(
        _build_warehouse(spark, options), options.most_writes
    ).items():
        print(f"{table}: {len(partitions)} partitions compacted")


def _run_rearrange(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    layout_args = {
        "grain": options.to_grain,
        "shards": options.to_shards,
        "buckets": options.to_buckets,
    }
    overrides = {
        name: value for name, value in layout_args.items() if value is not None
    }
    maintenance.rearrange(
        warehouse,
        dataclasses.replace(warehouse.layout, **overrides),
        _storage(options.to_store),
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = catalog()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder for tables and staging files"
    )
    warehouse_parser.add_argument(
        "--namespace", default="market", help="the catalog database of the tables"
    )
    warehouse_parser.add_argument(
        "--grain",
        choices=GRAINS,
        default=Layout.grain,
        help="the period that a partition covers",
    )
    warehouse_parser.add_argument(
        "--shards", type=int, default=Layout.shards, help="the partitions per period"
    )
    warehouse_parser.add_argument(
        "--buckets",
        type=int,
        default=Layout.buckets,
        help="buckets by ticker; a multiple of shards",
    )
    repeatable = {"nargs": "+", "action": "append", "default": []}
    endpoint_metavar = ("FORMAT", "KEY=VALUE")
    warehouse_parser.add_argument(
        "--store",
        **repeatable,
        metavar=("TABLE FORMAT", "KEY=VALUE"),
        help="how to keep a table",
    )
    pipeline_parser = argparse.ArgumentParser(
        add_help=False, parents=[data_parser, warehouse_parser]
    )
    pipeline_parser.add_argument(
        "--quotes",
        **repeatable,
        metavar=endpoint_metavar,
        help="where quotes land, if not in the data folder",
    )
    pipeline_parser.add_argument(
        "--publish",
        **repeatable,
        metavar=endpoint_metavar,
        help="where else the return table goes",
    )
    pipeline_parser.add_argument(
        "--extra-columns",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="look for further columns of the quotes, and keep them in the bar table",
    )
    validation_parser = argparse.ArgumentParser(add_help=False)
    validation_parser.add_argument(
        "--tolerance",
        type=float,
        help="refuse the bars if a greater share is impossible in one way",
    )

    parser = argparse.ArgumentParser(prog="afterbell")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=None
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[pipeline_parser, validation_parser],
        help="rebuild bars, instruments and returns",
    )
    refresh_parser.add_argument("--start-month", required=True, metavar="YYYY-MM")
    refresh_parser.add_argument(
        "--end-month",
        required=True,
        metavar="YYYY-MM",
        help="the first month to leave out",
    )
    refresh_parser.add_argument(
        "--tickers", nargs="+", help="by default, every ticker that any run asked for"
    )
    refresh_parser.add_argument(
        "--refresh-id", help="give the same id again to resume a stopped refresh"
    )
    refresh_parser.set_defaults(run=_run_refresh)

    update_parser = subparsers.add_parser(
        "update",
        parents=[pipeline_parser],
        help="bring the last refresh's tickers up to date",
    )
    update_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time of the job in UTC; by default now",
    )
    update_parser.add_argument(
        "--late-days",
        type=int,
        default=schedule.ALLOWED_LATENESS.days,
        help="how late a download may land",
    )
    update_parser.set_defaults(run=_run_update)

    deliver_parser = subparsers.add_parser(
        "deliver",
        parents=[warehouse_parser, validation_parser],
        help="merge bars, with any new columns",
    )
    deliver_parser.add_argument(
        "--bars",
        required=True,
        nargs="+",
        metavar=endpoint_metavar,
        help="for example: csv path=FOLDER",
    )
    deliver_parser.set_defaults(run=_run_deliver)

    load_parser = subparsers.add_parser(
        "load",
        parents=[warehouse_parser],
        help="rebuild the tables from staged CSV files",
    )
    load_parser.add_argument(
        "--bar-files",
        required=True,
        help="a folder with one folder run_id=<number> per file",
    )
    load_parser.add_argument(
        "--instrument-files", required=True, help="a folder of the same form"
    )
    load_parser.set_defaults(run=_run_load)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[warehouse_parser],
        help="rewrite partitions that many loads have added to",
    )
    compact_parser.add_argument(
        "--most-writes",
        type=int,
        default=maintenance.MAX_WRITES_PER_PARTITION,
        help="how many loads are fine",
    )
    compact_parser.set_defaults(run=_run_compact)

    rearrange_parser = subparsers.add_parser(
        "rearrange",
        parents=[warehouse_parser],
        help="give stored tables another layout or format",
    )
    rearrange_parser.add_argument("--to-grain", choices=GRAINS)
    rearrange_parser.add_argument("--to-shards", type=int)
    rearrange_parser.add_argument("--to-buckets", type=int)
    rearrange_parser.add_argument(
        "--to-store", **repeatable, metavar=("TABLE FORMAT", "KEY=VALUE")
    )
    rearrange_parser.set_defaults(run=_run_rearrange)

    query_parser = subparsers.add_parser(
        "query", parents=[data_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; by default it is previewed",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.run:
        options.run(spark or build_session(), options)
    else:
        for name, query in catalog().items():
            print(f"{name:29} {inspect.getdoc(query).splitlines()[0]}")
