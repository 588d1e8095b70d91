"""Incremental updates to the warehouse between full refreshes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from afterbell.functions.dates import MIN_DATE, MonthRange, parse_month
from afterbell.operators import revisions
from afterbell.operators.instruments import instrument_changes
from afterbell.operators.quotes import extra_columns, get_current_bars
from afterbell.operators.returns import deduplicate_bars, enrich_returns, is_return_row
from afterbell.plans import restating, specs
from afterbell.plans.branches import run_in_parallel
from afterbell.schemas import BAR_KEY, BAR_VALUE_COLUMNS, from_published, to_published
from afterbell.sources.columns import conform_to_schema
from afterbell.sources.layout import TableSpec
from afterbell.sources.matching import deduplicate_in_buckets, bucketed_left_join
from afterbell.sources.rules import ValidationRule
from afterbell.sources.scratch import cached, snapshot
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse


def init_bar_table(
    warehouse: Warehouse, bars: DataFrame, rules: Sequence[ValidationRule] = ()
) -> DataFrame:
    """Initialize the bar table from cleaned bars, deduplicating them by bar key."""
    table = warehouse.table(specs.BARS)
    deduplicated = deduplicate_in_buckets(
        bars, "ticker", table.buckets, lambda df: df.dropDuplicates(list(BAR_KEY))
    )
    return table.replace(to_published(deduplicated), rules=rules)


def init_instrument_table(warehouse: Warehouse, instruments: DataFrame) -> DataFrame:
    """Initialize the instrument table, dropping duplicate rows."""
    return warehouse.table(specs.INSTRUMENTS).replace(
        to_published(instruments.distinct())
    )


def _changes(
    bars: Table, incoming: DataFrame, extra: StructType, near: DataFrame
) -> DataFrame:
    bars.evolve(extra)
    incoming = from_published(conform_to_schema(to_published(incoming), bars.schema))
    return revisions.bar_changes(
        from_published(bars.read_near(to_published(near))), incoming, bars.buckets
    )


def log_changes(
    warehouse: Warehouse,
    incoming: DataFrame,
    extra: StructType,
    near: DataFrame | None = None,
    log: TableSpec = specs.BAR_CHANGES,
) -> DataFrame:
    """Add the `extra` columns to the bar table's schema, then write new or changed `incoming` bars to `log`.

    `near` is an optional, cheaper DataFrame with the same tickers and dates, used for partition pruning.
    """
    bars = warehouse.table(specs.BARS)
    changes = _changes(bars, incoming, extra, incoming if near is None else near)
    return warehouse.table(log).replace(changes, bars.extra_columns())


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Mark the affected returns as stale, then apply the logged changes to the bar table."""
    restating.mark_stale(
        warehouse, changes.select("ticker", col("trade_date").alias("since"))
    )
    is_update = col("merge_action") == "updated"
    warehouse.table(specs.BARS).apply_changes(
        to_published(changes), specs.PUBLISHED_KEY, is_update
    )


def _with_merge_actions(table: Table, changes: DataFrame, key: list[str]) -> DataFrame:
    merged = bucketed_left_join(
        from_published(table.read()),
        changes.select(*key, "merge_action"),
        key,
        table.buckets,
    )
    return merged.fillna("unchanged", ["merge_action"])


def merge_quotes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Upsert landed quotes into the bar table and return all bars with their `merge_action`.

    Only partitions with updated bars are rewritten. The merge is idempotent: rerunning it writes no bars.
    """
    bars = warehouse.table(specs.BARS)
    incoming = get_current_bars(quotes, bars.buckets)
    changes = log_changes(warehouse, incoming, extra_columns(incoming), near=quotes)
    merge_changes(warehouse, changes)
    merged = _with_merge_actions(bars, changes, list(BAR_KEY))
    return merged.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, *merged.drop(*BAR_KEY, *BAR_VALUE_COLUMNS).columns
    )


def apply_corrections(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Update existing bars without inserting new ones, and return the restated daily ratios."""
    bars = warehouse.table(specs.BARS)
    incoming = get_current_bars(quotes, bars.buckets)
    updates = _changes(bars, incoming, extra_columns(incoming), quotes).filter(
        col("merge_action") == "updated"
    )
    corrections = warehouse.table(specs.BAR_CHANGES).replace(
        updates, bars.extra_columns()
    )
    restated = revisions.compute_restated_ratios(
        from_published(bars.read()), corrections
    )
    report = warehouse.table(specs.RESTATED_RETURNS).replace(restated)
    merge_changes(warehouse, corrections)
    return report


def merge_records(
    warehouse: Warehouse, records: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Upsert provider records into the instrument table and return all rows with their `merge_action`."""
    instruments = warehouse.table(specs.INSTRUMENTS)
    detected_changes = instrument_changes(
        from_published(instruments.read()), records, fallback
    )
    changes = warehouse.table(specs.INSTRUMENT_CHANGES).replace(detected_changes)
    instruments.upsert(to_published(changes), ["Ticker"])
    return _with_merge_actions(instruments, changes, ["ticker"])


def init_return_table(
    warehouse: Warehouse, bars: DataFrame, instruments: DataFrame
) -> None:
    """Initialize the return table from deduplicated bars, along with the month-end state for incremental appends."""
    with cached(revisions.compute_incremental_returns(bars)) as compounded:
        return_rows = to_published(
            enrich_returns(compounded.filter(is_return_row()), instruments)
        )
        writes = {
            specs.RETURNS.name: lambda: warehouse.table(specs.RETURNS).replace(
                return_rows
            ),
            specs.MONTH_ENDS.name: lambda: warehouse.table(specs.MONTH_ENDS).replace(
                revisions.month_ends(compounded)
            ),
        }
        run_in_parallel(warehouse.spark, writes)


def init_input_tables(
    warehouse: Warehouse, bars: DataFrame, instruments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Initialize the bar and instrument tables in parallel and return both with internal column names."""
    writes = {
        specs.BARS.name: lambda: from_published(init_bar_table(warehouse, bars)),
        specs.INSTRUMENTS.name: lambda: from_published(
            init_instrument_table(warehouse, instruments)
        ),
    }
    return tuple(run_in_parallel(warehouse.spark, writes).values())


def update_tables(
    warehouse: Warehouse, quotes: DataFrame, records: DataFrame, fallback: DataFrame
) -> DataFrame:
    """Merge quotes and provider records, then restate the return table to match a full rebuild.

    Returns that table, with `relabelled` flagging rows whose name or country changed. If either merge
    fails, the return table is left unchanged and the next update catches up.
    """
    merges = {
        specs.BARS.name: lambda: merge_quotes(warehouse, quotes),
        specs.INSTRUMENTS.name: lambda: merge_records(warehouse, records, fallback),
    }
    run_in_parallel(warehouse.spark, merges)
    changes = restating.restate_stale_returns(warehouse)
    table = warehouse.table(specs.RETURNS)
    stored = table.read()
    if changes is None:
        return stored.withColumn("relabelled", lit(False))
    relabelled = changes.filter("relabelled").select(*specs.PUBLISHED_KEY, "relabelled")
    flagged = bucketed_left_join(
        stored, relabelled, specs.PUBLISHED_KEY, table.buckets
    ).fillna(False, ["relabelled"])
    return flagged.select(*stored.columns, "relabelled")


def append_returns(
    warehouse: Warehouse, bars: DataFrame, instruments: DataFrame, since_month: str
) -> DataFrame:
    """Extend the tables created by `init_return_table` from `since_month` onward and return that period's returns.

    Both tables must be complete up to that month. Earlier bars and returns are not read, and existing rows
    are not duplicated.
    """
    recent_months = MonthRange(parse_month(since_month), date.max)
    table = warehouse.table(specs.RETURNS)
    month_end_table = warehouse.table(specs.MONTH_ENDS)
    prior_month_ends = month_end_table.read(MonthRange(MIN_DATE, recent_months.start))
    compounded = snapshot(
        revisions.compute_incremental_returns(
            deduplicate_bars(bars.filter(recent_months.contains("trade_date"))),
            prior_month_ends,
        )
    )
    return_rows = enrich_returns(compounded.filter(is_return_row()), instruments)
    new_rows = to_published(
        return_rows.join(
            from_published(table.read(recent_months)), list(BAR_KEY), "left_anti"
        )
    )
    writes = {
        specs.RETURNS.name: lambda: table.append(new_rows),
        specs.MONTH_ENDS.name: lambda: month_end_table.upsert(
            revisions.month_ends(compounded), ["ticker", "month_start"]
        ),
    }
    run_in_parallel(warehouse.spark, writes)
    return table.read(recent_months)


def overwrite_run_returns(
    warehouse: Warehouse, requests: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Overwrite the returns of only the given runs in the shared table, and return the full table."""
    table = warehouse.table(specs.RUN_RETURNS)
    table.upsert(
        to_published(revisions.run_returns(requests, quotes)),
        ["run_id"],
        replacing=requests,
    )
    return table.read().drop("requested_at")
