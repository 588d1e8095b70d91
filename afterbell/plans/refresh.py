"""Full refresh: ingest prices and instruments in parallel, then join them to build the return table."""

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from afterbell.functions.dates import MonthRange
from afterbell.operators import returns
from afterbell.operators.instruments import build_instrument_dimension
from afterbell.operators.quotes import extra_columns, get_requested_bars
from afterbell.operators.requests import to_ticker_df
from afterbell.plans.branches import run_in_parallel
from afterbell.plans.specs import BARS, INSTRUMENTS, RETURNS
from afterbell.schemas import BAR_KEY, from_published, to_published
from afterbell.sources.columns import build_storage_schema
from afterbell.sources.layout import TableSpec
from afterbell.sources.rules import ValidationRule, required_rule
from afterbell.sources.warehouse import Warehouse

BARS_VIEW = "market_bars"
INSTRUMENTS_VIEW = "market_instruments"
DAILY_RETURNS_VIEW = "daily_returns"
# Table note used as a completion marker: it records which refresh built the table.
RECEIPT = "finished_by"


def stage_as_external(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    extra: StructType = StructType(),
) -> DataFrame:
    """Stage rows as CSV files and read them back through an external table."""
    schema = build_storage_schema(StructType.fromDDL(spec.columns), extra)
    staging_dir = warehouse.stage(spec.name, to_published(rows).select(*schema.names))
    return warehouse.expose(spec.name, staging_dir, schema)


def ingest_prices(
    warehouse: Warehouse,
    quotes: DataFrame,
    tickers: DataFrame | Iterable[str],
    start_month: str,
    end_month: str,
    rules: Sequence[ValidationRule] = (),
) -> DataFrame:
    """Overwrite the bar table with the latest complete quotes for `tickers`, unless they violate `rules`.

    The end month is exclusive. Extra columns in the quotes are written to the table too.
    """
    bars = get_requested_bars(quotes, tickers, MonthRange.parse(start_month, end_month))
    extra = extra_columns(bars)
    return warehouse.table(BARS).replace(
        stage_as_external(warehouse, BARS, bars, extra), extra, rules
    )


def load_instruments(
    warehouse: Warehouse, instruments: DataFrame, spec: TableSpec = INSTRUMENTS
) -> DataFrame:
    """Stage instruments and, if their key is valid, overwrite the table with a snapshot. The files are read once."""
    table = warehouse.table(spec)
    rules = (
        [required_rule("Ticker"), table.unique_key()]
        if spec.cluster_by
        else [required_rule("Ticker")]
    )
    return table.replace(stage_as_external(warehouse, spec, instruments), rules=rules)


def ingest_instruments(
    warehouse: Warehouse,
    records: DataFrame,
    fallback: DataFrame,
    tickers: DataFrame | Iterable[str],
) -> DataFrame:
    """Overwrite the instrument table with one row per requested ticker."""
    return load_instruments(
        warehouse, build_instrument_dimension(tickers, records, fallback)
    )


def get_view_name(warehouse: Warehouse, view: str) -> str:
    """Prefix a view name with the warehouse namespace, since temp views have no namespace of their own."""
    return f"{warehouse.namespace}_{view}"


def register_return_views(
    warehouse: Warehouse,
    bars: DataFrame,
    instruments: DataFrame,
    has_repeats: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Register both inputs and the daily returns as temp views for SQL queries, and return the enriched returns."""
    value_columns = [*returns.RETURN_PRICE_COLUMNS, *carry]
    daily_df = returns.compute_daily_ratios(
        returns.deduplicate_bars(bars, value_columns)
        if has_repeats
        else bars.select(*BAR_KEY, *value_columns)
    )
    for name, df in {
        BARS_VIEW: bars,
        INSTRUMENTS_VIEW: instruments,
        DAILY_RETURNS_VIEW: daily_df,
    }.items():
        df.createOrReplaceTempView(get_view_name(warehouse, name))
    return returns.enrich_returns(
        returns.with_cumulative_returns(daily_df.filter(returns.is_return_row())),
        instruments,
        carry,
    )


def build_returns(
    warehouse: Warehouse,
    output_table: str = RETURNS.name,
    bar_table: str = BARS.name,
    instrument_table: str = INSTRUMENTS.name,
    has_repeats: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rebuild a return table from the bar and instrument tables in the warehouse's namespace.

    Pass `has_repeats=False` to skip deduplication when bar keys are unique, as they are after `ingest_prices`. `carry`
    lists extra bar columns to pass through to the return rows. Bucketed tables need no shuffle.
    """
    bars, instruments = (
        from_published(warehouse.read(name)) for name in (bar_table, instrument_table)
    )
    table = warehouse.table(dataclasses.replace(RETURNS, name=output_table))
    returns_df = register_return_views(warehouse, bars, instruments, has_repeats, carry)
    return table.replace(to_published(returns_df), returns_df.select(*carry).schema)


def refresh(
    warehouse: Warehouse,
    quotes: DataFrame,
    records: DataFrame,
    fallback: DataFrame,
    tickers: DataFrame | Iterable[str],
    start_month: str,
    end_month: str,
    refresh_id: str | None = None,
    stop_after: str | None = None,
    rules: Sequence[ValidationRule] = (),
    carry: Sequence[str] = (),
) -> list[str]:
    """Rebuild the bar, instrument and return tables, and return the names of those that were built.

    Bars and instruments are built in parallel, and each completes even if the other fails. Rerunning with the same
    `refresh_id` resumes the refresh and skips the tables it already completed. Use a new id whenever the tickers or
    inputs change. `stop_after` names the last table to build, in the order above.

    See `ingest_prices` for `rules` and `build_returns` for `carry`.
    """
    MonthRange.parse(start_month, end_month)
    tickers = (
        to_ticker_df(warehouse.spark, tickers)
        if isinstance(tickers, DataFrame | str)
        else list(tickers)
    )
    stages = {
        BARS: lambda: ingest_prices(
            warehouse, quotes, tickers, start_month, end_month, rules
        ),
        INSTRUMENTS: lambda: ingest_instruments(warehouse, records, fallback, tickers),
        RETURNS: lambda: build_returns(warehouse, has_repeats=False, carry=carry),
    }
    stage_names = [spec.name for spec in stages]
    if stop_after not in (None, *stage_names):
        raise ValueError(f"a refresh has no stage {stop_after!r}")
    completion_marker = f"{refresh_id or uuid.uuid4().hex} {start_month} {end_month}"

    def run_stage(spec: TableSpec) -> None:
        stages[spec]()
        warehouse.table(spec).write_note(RECEIPT, completion_marker)

    def prepare_pending_stages(
        specs: Sequence[TableSpec],
    ) -> dict[str, Callable[[], None]]:
        """Return the stages that still need to run, after clearing the completion markers they will invalidate."""
        branches = {}
        for spec in specs:
            table = warehouse.table(spec)
            if table.note(RECEIPT) == completion_marker:
                table.open()
                continue
            for stale_table in (table, warehouse.table(RETURNS)):
                if stale_table.note(RECEIPT):
                    stale_table.write_note(RECEIPT, "")
            branches[spec.name] = partial(run_stage, spec)
        return branches

    requested_specs = list(stages)[: stage_names.index(stop_after or RETURNS.name) + 1]
    return [
        name
        for phase in (requested_specs[:2], requested_specs[2:])
        for name in run_in_parallel(warehouse.spark, prepare_pending_stages(phase))
    ]


def build_refresh_report(warehouse: Warehouse) -> DataFrame:
    """Check that a refresh completed all three tables, and report row counts and the date range per instrument."""
    tables = [warehouse.table(spec) for spec in (BARS, INSTRUMENTS, RETURNS)]
    if incomplete_tables := [table.name for table in tables if not table.note(RECEIPT)]:
        raise RuntimeError(f"no refresh has finished {', '.join(incomplete_tables)}")
    bars, instruments, stored_returns = (
        from_published(table.read()) for table in tables
    )
    bar_stats_df = bars.groupBy("ticker").agg(
        count("*").alias("bar_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return_counts_df = stored_returns.groupBy("ticker").agg(
        count("*").alias("return_rows")
    )
    return (
        instruments.join(bar_stats_df, "ticker", "left")
        .join(return_counts_df, "ticker", "left")
        .fillna(0, ["bar_rows", "return_rows"])
        .select("ticker", "bar_rows", "return_rows", "first_date", "last_date")
    )
