"""Monthly schedule: an initial full refresh, followed by incremental updates for the same ticker selection."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from afterbell.functions.dates import MonthRange, parse_month
from afterbell.operators import returns, revisions
from afterbell.operators.quotes import extra_columns, get_requested_bars
from afterbell.operators.requests import to_ticker_df
from afterbell.plans import restating, specs, updates
from afterbell.plans.branches import run_in_parallel
from afterbell.schemas import from_published, to_published
from afterbell.sources.columns import get_untyped_columns
from afterbell.sources.layout import TableSpec
from afterbell.sources.scratch import snapshot
from afterbell.sources.warehouse import Warehouse

# Maximum expected delay between a quote's download and its arrival.
ALLOWED_LATENESS = timedelta(days=45)
# Note on the selection table that stores the as-of time of the last completed job.
LAST_JOB_NOTE = "last_job"


def _fetched_before(cutoff: datetime) -> Column:
    return col("fetched_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def _get_bars_as_of(
    quotes: DataFrame, tickers: DataFrame, start_date: date, as_of: datetime
) -> DataFrame:
    """Return the bars for completed months, as known at `as_of` (UTC)."""
    return get_requested_bars(
        quotes.filter(_fetched_before(as_of)),
        tickers,
        MonthRange(start_date, as_of.date().replace(day=1)),
    )


def read_selected_tickers(warehouse: Warehouse) -> DataFrame:
    selection_table = warehouse.table(specs.SELECTION)
    if not selection_table.exists():
        raise RuntimeError(
            f"no refresh has stored its selection in {warehouse.namespace}"
        )
    return selection_table.read()


def prepare_updates(
    warehouse: Warehouse, tickers: DataFrame | Iterable[str], start_month: str
) -> None:
    """After a refresh, store the state that `update` needs: the tickers, start month and each ticker's month ends."""
    compounded_df = revisions.compute_incremental_returns(
        from_published(warehouse.table(specs.BARS).read())
    )
    warehouse.table(specs.MONTH_ENDS).replace(revisions.month_ends(compounded_df))
    selection_df = to_ticker_df(warehouse.spark, tickers).withColumn(
        "start_date", lit(parse_month(start_month))
    )
    warehouse.table(specs.SELECTION).replace(selection_df)


def start(
    warehouse: Warehouse,
    quotes: DataFrame,
    tickers: DataFrame | Iterable[str],
    start_month: str,
    as_of: datetime,
) -> None:
    """Run the initial load: rebuild the bars as known at `as_of`, and the returns with their `revised_on` date."""
    tickers = to_ticker_df(warehouse.spark, tickers)
    bars_df = warehouse.table(specs.BARS).replace(
        to_published(_get_bars_as_of(quotes, tickers, parse_month(start_month), as_of))
    )
    returns_df = returns.with_cumulative_returns(
        returns.return_rows(from_published(bars_df))
    )
    dated_returns_df = to_published(
        returns_df.withColumn("revised_on", lit(as_of.date()))
    )
    write_jobs = {
        specs.DATED_RETURNS.name: lambda: warehouse.table(specs.DATED_RETURNS).replace(
            dated_returns_df
        ),
        specs.SELECTION.name: lambda: prepare_updates(warehouse, tickers, start_month),
    }
    run_in_parallel(warehouse.spark, write_jobs)
    warehouse.table(specs.SELECTION).write_note(LAST_JOB_NOTE, as_of.isoformat())


def filter_unprocessed_quotes(
    quotes: DataFrame, last_job_time: datetime, lateness: timedelta
) -> DataFrame:
    """Keep quotes that the last job may have missed: those fetched too recently, or whose month was incomplete.

    Only a bar's oldest quotes are dropped, so the latest remaining quote is also the latest overall.
    """
    return quotes.filter(
        ~_fetched_before(last_job_time - lateness)
        | (col("trade_date") >= last_job_time.date().replace(day=1))
    )


def update(
    warehouse: Warehouse,
    quotes: DataFrame,
    as_of: datetime,
    target: TableSpec = specs.DATED_RETURNS,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> None:
    """Incrementally update the bars and the return table `target` to match a full refresh at `as_of`.

    Names and countries are synced from the instrument table. Quotes that had arrived by the last job are not compared
    again; a quote is assumed to arrive within `lateness` of its download. Pass None to compare all quotes, e.g. after
    backfilling old downloads. An interrupted update is safe to rerun.
    """
    selection_df = read_selected_tickers(warehouse)
    selection_table = warehouse.table(specs.SELECTION)
    if not (first_row := selection_df.first()):
        return
    last_job_time = (
        datetime.fromisoformat(last_job_iso)
        if (last_job_iso := selection_table.note(LAST_JOB_NOTE))
        else None
    )
    if last_job_time and last_job_time <= as_of and lateness is not None:
        quotes = filter_unprocessed_quotes(quotes, last_job_time, lateness)
    incoming_df = _get_bars_as_of(quotes, selection_df, first_row.start_date, as_of)
    extra_schema = extra_columns(incoming_df)
    updates.merge_changes(
        warehouse,
        updates.log_changes(
            warehouse,
            snapshot(incoming_df.drop(*get_untyped_columns(extra_schema))),
            extra_schema,
        ),
    )
    restating.restate_stale_returns(warehouse, target, as_of.date())
    selection_table.write_note(LAST_JOB_NOTE, as_of.isoformat())
