"""Incrementally restate stored returns after bars or instruments are merged, for the changed tickers only.

Before merging bars, a job records the date from which each ticker's returns are stale. Tickers with a changed name or
country are detected by comparing the instrument table with the labels on the return rows, and added to that list. The
list is only marked as processed once the returns are up to date, so a job can safely be interrupted at any point.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc, when

from afterbell.operators import returns, revisions
from afterbell.operators.instruments import DETAIL_COLUMNS
from afterbell.plans import specs
from afterbell.plans.branches import run_in_parallel
from afterbell.schemas import BAR_KEY, COMPONENTS, from_published, to_published
from afterbell.sources.layout import TableSpec
from afterbell.sources.matching import bucketed_full_join
from afterbell.sources.scratch import broadcast_if_small, snapshot
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse

# Table notes: whether the stale tickers have been processed, and which return table version the labels belong to.
SETTLED, DESCRIBES = "settled", "describes"


def _has_pending_restatements(stale_table: Table) -> bool:
    return stale_table.exists() and stale_table.note(SETTLED) is None


def mark_stale(warehouse: Warehouse, tickers: DataFrame) -> None:
    """Mark each `ticker`'s returns as stale from its `since` date, if the warehouse is set up for updates."""
    if warehouse.table(specs.MONTH_ENDS).exists():
        stale_table = warehouse.table(specs.STALE_RETURNS)
        tickers = (
            tickers.unionByName(stale_table.read())
            if _has_pending_restatements(stale_table)
            else tickers
        )
        stale_table.replace(
            tickers.groupBy("ticker").agg(F.min("since").alias("since"))
        )


def _mark_relabelled_stale(warehouse: Warehouse, return_table: Table) -> None:
    """Mark tickers whose name or country changed as stale from their first month.

    The labels in use are cached, so the return table is only scanned for them once after each rebuild.
    """
    label_table = warehouse.table(specs.RETURN_LABELS)
    instruments_df = warehouse.table(specs.INSTRUMENTS).read()
    is_cache_valid = label_table.note(DESCRIBES) == return_table.path
    stored_labels_df = (
        label_table.read()
        if is_cache_valid
        else return_table.read().select(*instruments_df.columns).distinct()
    )
    joined_df = (
        from_published(stored_labels_df)
        .alias("old")
        .join(from_published(instruments_df).alias("new"), "ticker", "full")
    )
    old_labels, new_labels = (
        struct(*(f"{side}.{name}" for name in DETAIL_COLUMNS))
        for side in ("old", "new")
    )
    changed_df = broadcast_if_small(
        joined_df.filter(old_labels != new_labels).select("ticker")
    )
    if partition_split := warehouse.layout.split_at(
        changed_df, "ticker", lit(date.max)
    ):
        month_ends_df = (
            warehouse.table(specs.MONTH_ENDS)
            .read(partitions=partition_split[0])
            .join(changed_df, "ticker")
        )
        mark_stale(
            warehouse, month_ends_df.select("ticker", col("month_start").alias("since"))
        )
    if partition_split or not is_cache_valid:
        label_table.replace(instruments_df)
        label_table.write_note(DESCRIBES, return_table.path)


def _diff_rows(
    stored_df: DataFrame,
    recomputed_df: DataFrame,
    revision_date: date | None,
    num_buckets: int,
) -> DataFrame:
    """Compare recomputed rows with stored rows. A stored row with no match was removed by a correction."""
    before_df = stored_df.select(
        *BAR_KEY, struct(*stored_df.drop(*BAR_KEY).columns).alias("before")
    )
    joined_df = bucketed_full_join(recomputed_df, before_df, BAR_KEY, num_buckets)

    def is_unchanged(columns: tuple[str, ...]) -> Column:
        return struct(*(f"before.{name}" for name in columns)) == struct(*columns)

    if "revised_on" in stored_df.columns:
        joined_df = joined_df.withColumn(
            "revised_on",
            when(is_unchanged(COMPONENTS), col("before.revised_on")).otherwise(
                revision_date
            ),
        )
    if "short_name" in stored_df.columns:
        joined_df = joined_df.withColumn(
            "relabelled", col("before").isNotNull() & ~is_unchanged(DETAIL_COLUMNS)
        )
    return to_published(
        joined_df.withColumn("was_stored", col("before").isNotNull()).drop("before")
    )


def _get_change_log_table(
    warehouse: Warehouse, target: TableSpec, has_labels: bool
) -> Table:
    """Return the change log table for updates to `target`. It uses the same bucketing, if any."""
    columns = f"{target.columns}, was_stored boolean{', relabelled boolean' if has_labels else ''}"
    series = target.series if warehouse.layout.buckets else None
    return warehouse.table(TableSpec(f"{target.name}_changes", columns, series=series))


def restate_stale_returns(
    warehouse: Warehouse,
    target: TableSpec = specs.RETURNS,
    revision_date: date | None = None,
) -> DataFrame | None:
    """Update the return table `target` to match a full rebuild. Return the affected rows, or None if nothing is stale.

    Each stale ticker is recomputed from the month end before its earliest new or changed bar; rows before that bar are
    left unchanged. Only the ticker's shard is read, and bars and returns only from that month's partition onwards.
    If the table has a `revised_on` column, it is set to `revision_date` for rows whose ratios change. With bucketed
    tables, stored bars and returns are not shuffled.
    """
    bar_table, month_end_table, stale_table, return_table = map(
        warehouse.table, (specs.BARS, specs.MONTH_ENDS, specs.STALE_RETURNS, target)
    )
    if not (month_end_table.exists() and return_table.exists()):
        raise RuntimeError(f"{return_table.name} has not been prepared for updates")
    if has_labels := "Name" in return_table.schema.names:
        _mark_relabelled_stale(warehouse, return_table)
    partition_split = _has_pending_restatements(
        stale_table
    ) and warehouse.layout.split_at(
        stale_table.read(), "ticker", trunc("since", "month")
    )
    if not partition_split:
        return None
    earlier_partitions, later_partitions = partition_split
    stale_df = broadcast_if_small(stale_table.read().toDF("ticker", "_since"))
    passthrough_columns = return_table.extra_columns().names
    is_before_stale_month = col("trade_date") < trunc("_since", "month")
    is_stale = col("trade_date") >= col("_since")

    bars_df = (
        from_published(bar_table.read(partitions=later_partitions))
        .join(stale_df, "ticker")
        .filter(~is_before_stale_month)
    )
    prior_month_ends_df = (
        month_end_table.read(partitions=earlier_partitions)
        .join(stale_df, "ticker")
        .filter(is_before_stale_month)
    )
    compounded_df = revisions.compute_incremental_returns(
        bars_df, prior_month_ends_df, ["_since", *passthrough_columns]
    )
    recomputed_df = compounded_df.filter(is_stale & returns.is_return_row())
    if has_labels:
        recomputed_df = returns.enrich_returns(
            recomputed_df,
            from_published(warehouse.table(specs.INSTRUMENTS).read()),
            passthrough_columns,
        )
    stored_df = (
        from_published(return_table.read(partitions=later_partitions))
        .join(stale_df, "ticker")
        .filter(is_stale)
    )

    # Materialize both results before modifying either table, since both are derived from the month ends.
    diff_df = _diff_rows(stored_df, recomputed_df, revision_date, return_table.buckets)
    log_table = _get_change_log_table(warehouse, target, has_labels)
    materialize_jobs = {
        target.name: lambda: log_table.replace(diff_df, return_table.extra_columns()),
        specs.MONTH_ENDS.name: lambda: snapshot(revisions.month_ends(compounded_df)),
    }
    changes_df, revised_month_ends_df = run_in_parallel(
        warehouse.spark, materialize_jobs
    ).values()
    was_stored = col("was_stored")
    is_deleted = col("OvernigtReturn").isNull()
    write_jobs = {
        target.name: lambda: return_table.apply_changes(
            changes_df, specs.PUBLISHED_KEY, was_stored, is_deleted
        ),
        specs.MONTH_ENDS.name: lambda: month_end_table.upsert(
            revised_month_ends_df, ["ticker", "month_start"]
        ),
    }
    run_in_parallel(warehouse.spark, write_jobs)
    stale_table.write_note(SETTLED, "")
    return changes_df
