"""Streaming jobs that monitor the feed's volume, data quality and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.dates import count_distinct_dates, epoch_micros
from afterbell.operators.quotes import is_complete
from afterbell.sources.layout import TableSpec
from afterbell.sources.scratch import cached
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming.runner import start_job

ON_TIME_THRESHOLD_SECONDS = 1800

DELIVERY_KEY = ("window_start", "run_id", "ticker")
COUNT_COLUMNS = ("landed_rows", "distinct_rows", "incomplete_rows")
_COUNTS_DDL = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)

DELIVERIES = TableSpec(
    "feed_deliveries",
    f"window_start timestamp_ntz, run_id bigint, ticker string, {_COUNTS_DDL}",
    date_column="window_start",
)
FEED_HEALTH = TableSpec(
    "feed_health",
    f"window_start timestamp_ntz, {_COUNTS_DDL}, run_count bigint",
    date_column="window_start",
)
RUN_DELAYS = TableSpec(
    "run_delays",
    "run_id bigint, first_fetched_at timestamp_ntz, delay_seconds bigint, status string, requested_at timestamp_ntz",
    ("run_id",),
    "requested_at",
)


def count_deliveries(quotes: DataFrame, lateness: str | None = None) -> DataFrame:
    """Count rows, distinct dates and incomplete dates per hour, run and ticker. Supports streaming and batch input.

    Seen dates are kept in streaming state, so duplicates are detected no matter how late they arrive.
    A `lateness` such as "45 days" bounds that state with a watermark: windows further behind the latest fetch time
    are evicted, their counts become final, and late rows for them are dropped.
    """
    # Watermarks require a TIMESTAMP column, but the feed stores UTC times as TIMESTAMP_NTZ.
    events = quotes.withColumn("instant", timestamp_micros(epoch_micros("fetched_at")))
    if lateness:
        events = events.withWatermark("instant", lateness)
    counts = events.groupBy(window("instant", "1 hour"), "run_id", "ticker").agg(
        count("*").alias("landed_rows"),
        count_distinct_dates().alias("distinct_rows"),
        count_distinct_dates(~is_complete()).alias("incomplete_rows"),
    )
    window_start = timestamp_add(
        "SECOND", unix_seconds("window.start"), lit("1970-01-01").cast("timestamp_ntz")
    )
    return counts.select(
        window_start.alias("window_start"), "run_id", "ticker", *COUNT_COLUMNS
    )


def aggregate_hourly_health(delivery_log: DataFrame) -> DataFrame:
    """Aggregate deliveries per hour. Counts never decrease, so each delivery is deduplicated by taking the maximum."""
    deliveries = delivery_log.groupBy(*DELIVERY_KEY).agg(
        *(F.max(name).alias(name) for name in COUNT_COLUMNS)
    )
    return deliveries.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        count_distinct("run_id").alias("run_count"),
    )


def start_feed_health(
    warehouse: Warehouse,
    quotes: DataFrame,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of landed, distinct and incomplete quotes, recomputing only the affected hours.

    Late rows are never dropped unless `lateness` is set (see `count_deliveries`).
    """
    log_table = warehouse.table(DELIVERIES)
    health_table = warehouse.table(FEED_HEALTH)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as changes:
            log_table.append(changes)
            hours = changes.select("window_start").distinct()
            # A micro-batch covers a short time range, so literal bounds let the scan skip most of the log's files.
            bounds = hours.agg(
                F.min("window_start").cast("string"),
                F.max("window_start").cast("string"),
            ).first()
            in_range = col("window_start").between(
                *(lit(bound).cast("timestamp_ntz") for bound in bounds)
            )
            affected_deliveries = (
                log_table.read_near(hours)
                .filter(in_range)
                .join(hours, "window_start", "left_semi")
            )
            health_table.upsert(
                aggregate_hourly_health(affected_deliveries),
                ["window_start"],
                replacing=hours,
            )

    return start_job(
        warehouse,
        FEED_HEALTH,
        count_deliveries(quotes, lateness),
        process_batch,
        interval,
    )


def run_delays(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each requested run's delay to its first quote and its `status`. Supports streaming and batch input.

    The inputs are unioned and aggregated rather than joined: the state is two timestamps per run,
    whichever side arrives first, and a run without quotes is emitted without waiting for a watermark.
    """
    events = requests.select("run_id", "requested_at").unionByName(
        quotes.select("run_id", "fetched_at"), allowMissingColumns=True
    )
    delay_micros = epoch_micros("first_fetched_at") - epoch_micros("requested_at")
    delay = col("delay_seconds")
    return (
        events.groupBy("run_id")
        .agg(
            F.min("requested_at").alias("requested_at"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .filter(col("requested_at").isNotNull())
        .withColumn("delay_seconds", floor(delay_micros / 1_000_000))
        .withColumn(
            "status",
            when(delay.isNull(), "no_feed")
            .when(delay <= ON_TIME_THRESHOLD_SECONDS, "on_time")
            .otherwise("late"),
        )
    )


def start_run_delays(
    warehouse: Warehouse,
    requests: DataFrame,
    quotes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the run delays table as data arrives on either stream."""
    table = warehouse.table(RUN_DELAYS)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as changes:
            table.upsert(changes, ["run_id"])

    return start_job(
        warehouse, RUN_DELAYS, run_delays(requests, quotes), process_batch, interval
    )
