"""Streaming jobs that maintain the bar, compounded return, alert and market breadth tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.ratios import compound
from afterbell.operators import returns
from afterbell.operators.instruments import with_country
from afterbell.operators.quotes import filter_complete_quotes, current_bars
from afterbell.operators.revisions import filter_newer_bars
from afterbell.schemas import BAR_KEY, BAR_VALUES_DDL, COMPONENTS
from afterbell.sources.layout import TableSpec
from afterbell.sources.scratch import cached
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.history import track_bar_revisions, track_revised_periods
from afterbell.streaming.runner import start_job

ALERT_LOWER_THRESHOLD = 0.95
ALERT_UPPER_THRESHOLD = 1.05
# A move across a longer gap does not count as an overnight move.
ALERT_MAX_DAYS = 7

_QUOTE_SCHEMA = f"ticker string, trade_date date, {BAR_VALUES_DDL}, run_id bigint, fetched_at timestamp_ntz"
LIVE_BARS = TableSpec("live_bars", _QUOTE_SCHEMA, BAR_KEY, "trade_date")
# Rows inserted or updated by the latest micro-batch.
LIVE_BAR_CHANGES = TableSpec("live_bar_changes", f"{_QUOTE_SCHEMA}, is_update boolean")
_TOTALS_SCHEMA = (
    "day_count bigint, last_date date, intraday_cumul double, overnight_cumul double"
)
# Summary per ticker and period: the first bar, the last close, and aggregates over the return rows after that bar.
_PERIOD_SCHEMA = f"period_start date, trade_date date, open_price double, close_price double, last_close double, {_TOTALS_SCHEMA}"
RUNNING_RETURNS = TableSpec(
    "running_returns",
    f"ticker string, {_TOTALS_SCHEMA}, periods array<struct<{_PERIOD_SCHEMA}>>",
    series="ticker",
)
ALERTS = TableSpec(
    "overnight_alerts",
    "ticker string, trade_date date, previous_date date, overnight double, direction string",
    BAR_KEY,
    "trade_date",
)
BREADTH_KEY = ("country", "trade_date")
# Ratios are summed as decimals, so retracting a corrected bar leaves no rounding error.
# Extreme ratios that would overflow the decimal sum are counted and summed separately.
_SUM_DECIMAL_TYPE = "decimal(38, 15)"
_RATIO_OVERFLOW_THRESHOLD = 1e13
BREADTH = TableSpec(
    "country_breadth",
    f"country string, trade_date date, ticker_count bigint, up_count bigint, intraday_sum {_SUM_DECIMAL_TYPE}, "
    "outsized_count bigint, outsized_sum double, batch_id bigint",
    BREADTH_KEY,
    "trade_date",
)


def start_bar_upserts(
    warehouse: Warehouse, quotes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest complete quote for each bar, based on fetch time rather than arrival order."""
    table = warehouse.table(LIVE_BARS)
    change_log = warehouse.table(LIVE_BAR_CHANGES)

    def process_batch(batch: DataFrame, _: int) -> None:
        changes = change_log.replace(
            filter_newer_bars(table.read_near(batch), current_bars(batch))
        )
        table.apply_changes(changes, BAR_KEY, col("is_update"))

    return start_job(
        warehouse, LIVE_BARS, filter_complete_quotes(quotes), process_batch, interval
    )


def _update_running_totals(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Upsert `revised` periods and recompute ticker totals, linking each period's first bar to the previous close."""
    stored_periods = stored.select("ticker", inline("periods"))
    combined = stored_periods.withColumn("age", lit(1)).unionByName(
        revised.withColumn("age", lit(0))
    )
    min_age = F.min("age").over(Window.partitionBy("ticker", "period_start"))
    periods = (
        combined.repartition("ticker")
        .withColumn("youngest", min_age)
        .filter("age = youngest")
    )
    periods_with_ratios = returns.with_ratios(
        periods.withColumn(
            "previous_close", lag("last_close").over(returns.date_ordered_window())
        )
    )
    first_bar = {
        name: when(returns.is_return_row(), col(name))
        for name in ("trade_date", *COMPONENTS)
    }

    def compound_component(component: str):
        first_product = compound(first_bar[component])
        rest_product = compound(f"{component}_cumul")
        return coalesce(
            first_product * rest_product, first_product, rest_product
        ).alias(f"{component}_cumul")

    return periods_with_ratios.groupBy("ticker").agg(
        (F.sum("day_count") + count(first_bar["trade_date"])).alias("day_count"),
        F.max(greatest("last_date", first_bar["trade_date"])).alias("last_date"),
        *map(compound_component, COMPONENTS),
        collect_list(struct(*stored_periods.drop("ticker").columns)).alias("periods"),
    )


def start_running_returns(
    warehouse: Warehouse, quotes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain compounded returns per ticker. A micro-batch recomputes only the changed periods, in their shards."""
    table = warehouse.table(RUNNING_RETURNS)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as revised:
            table.merge(revised, lambda stored: _update_running_totals(stored, revised))

    return start_job(
        warehouse,
        RUNNING_RETURNS,
        track_revised_periods(quotes),
        process_batch,
        interval,
    )


def read_running_returns(warehouse: Warehouse) -> DataFrame:
    """Read the current totals for tickers with at least one return row."""
    return (
        warehouse.table(RUNNING_RETURNS)
        .read()
        .filter(col("day_count") > 0)
        .drop("periods")
    )


def overnight_alerts(bars: DataFrame) -> DataFrame:
    """Return the bars whose overnight ratio reaches an alert threshold, with the move's `direction`.

    `bars` must include `previous_date` and `previous_close`.
    """
    overnight = col("overnight")
    return (
        returns.with_ratios(bars)
        .filter(datediff("trade_date", "previous_date") <= ALERT_MAX_DAYS)
        .filter(least("open_price", "previous_close") > 0)
        .withColumn(
            "direction",
            when(overnight >= ALERT_UPPER_THRESHOLD, "up").when(
                overnight <= ALERT_LOWER_THRESHOLD, "down"
            ),
        )
        .filter(col("direction").isNotNull())
    )


def start_overnight_alerts(
    warehouse: Warehouse, quotes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of active alerts, deleting any invalidated by a correction or a late bar."""
    table = warehouse.table(ALERTS)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as changes:
            table.upsert(changes.filter(col("weight") > 0), BAR_KEY, replacing=changes)

    return start_job(
        warehouse,
        ALERTS,
        overnight_alerts(track_bar_revisions(quotes, ALERT_MAX_DAYS)),
        process_batch,
        interval,
    )


def _compute_breadth_deltas(revisions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate retracted and added bars into breadth deltas per country and date."""
    weight = col("weight")
    is_outsized = col("intraday") >= _RATIO_OVERFLOW_THRESHOLD
    weighted_ratio = weight * col("intraday")
    return (
        with_country(returns.with_ratios(revisions), instruments, "left")
        .groupBy(*BREADTH_KEY)
        .agg(
            F.sum(weight).alias("ticker_count"),
            F.sum(
                when(col("close_price") >= col("open_price"), weight).otherwise(0)
            ).alias("up_count"),
            F.sum(
                when(is_outsized, 0).otherwise(weighted_ratio).cast(_SUM_DECIMAL_TYPE)
            ).alias("intraday_sum"),
            F.sum(when(is_outsized, weight).otherwise(0)).alias("outsized_count"),
            F.sum(when(is_outsized, weighted_ratio).otherwise(0)).alias("outsized_sum"),
        )
    )


def _apply_deltas_idempotently(
    stored: DataFrame, deltas: DataFrame, batch_id: int
) -> DataFrame:
    """Add a micro-batch's deltas to the stored sums, skipping rows whose `batch_id` shows they were already applied."""
    is_stored = col("batch_id").isNotNull()
    is_replay = F.max("batch_id") >= batch_id
    sums = (
        when(is_replay, F.sum(when(is_stored, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in deltas.drop(*BREADTH_KEY).columns
    )
    combined = stored.unionByName(deltas, allowMissingColumns=True)
    return combined.groupBy(*BREADTH_KEY).agg(
        *sums, lit(batch_id).cast("long").alias("batch_id")
    )


def start_country_breadth(
    warehouse: Warehouse,
    quotes: DataFrame,
    instruments: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain advancing instrument counts per country and date. `instruments` must stay fixed for the job's lifetime."""
    table = warehouse.table(BREADTH)

    def process_batch(revisions: DataFrame, batch_id: int) -> None:
        with cached(_compute_breadth_deltas(revisions, instruments)) as deltas:
            table.merge(
                deltas,
                lambda stored: _apply_deltas_idempotently(stored, deltas, batch_id),
            )

    valid_revisions = track_bar_revisions(quotes).filter(
        least("open_price", "close_price") > 0
    )
    return start_job(warehouse, BREADTH, valid_revisions, process_batch, interval)


def read_breadth(warehouse: Warehouse) -> DataFrame:
    """Read the current market breadth, excluding dates whose bars were all retracted by corrections."""
    ticker_count = col("ticker_count")
    outsized_sum = when(col("outsized_count") > 0, col("outsized_sum")).otherwise(0)
    return (
        warehouse.table(BREADTH)
        .read()
        .filter(ticker_count > 0)
        .select(
            "country",
            "trade_date",
            ticker_count,
            "up_count",
            (ticker_count - col("up_count")).alias("down_count"),
            ((col("intraday_sum").cast("double") + outsized_sum) / ticker_count).alias(
                "mean_intraday"
            ),
        )
    )
