"""Queries that replay the full stored feed through a streaming job, with restarts, and return its final table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import (
    CURRENT_BARS,
    IS_COMPLETE,
    VALUE_COLUMNS,
    returns_sql,
)
from afterbell.sources.warehouse import Warehouse
from afterbell.streaming import market, monitoring
from afterbell.streaming.landing import replay_tables

_WITH_CURRENT = f"WITH {returns_sql(CURRENT_BARS)}"


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    start_fn: Callable[..., StreamingQuery],
    tables: Sequence[str] = ("quote_feed",),
) -> Warehouse:
    warehouse = QueryInputs(spark, data_dir).warehouse_for("quote_feed")
    replay_tables(spark, data_dir, tables, partial(start_fn, warehouse))
    return warehouse


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest complete quote for each bar, with its run ID and fetch timestamp."""
    return (
        _run_replay(spark, data_dir, market.start_bar_upserts)
        .table(market.LIVE_BARS)
        .read()
    )


STREAM_BAR_UPSERTS_SQL = f"SELECT ticker, trade_date, {VALUE_COLUMNS}, run_id, fetched_at FROM ({CURRENT_BARS})"


def stream_running_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative returns per instrument, accounting for backfills and corrections."""
    return market.read_running_returns(
        _run_replay(spark, data_dir, market.start_running_returns)
    )


STREAM_RUNNING_RETURNS_SQL = f"""{_WITH_CURRENT}
SELECT ticker, day_count, last_date, intraday_cumul, overnight_cumul FROM finals"""


def stream_overnight_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for overnight moves of at least 5%, excluding those invalidated by later quotes."""
    return (
        _run_replay(spark, data_dir, market.start_overnight_alerts)
        .table(market.ALERTS)
        .read()
    )


STREAM_OVERNIGHT_ALERTS_SQL = f"""{_WITH_CURRENT}
SELECT ticker, trade_date, previous_date, overnight, if(overnight > 1, 'up', 'down') AS direction
FROM ratios
WHERE trade_date - previous_date <= 7 AND open_price > 0 AND previous_close > 0
  AND (overnight >= 1.05 OR overnight <= 0.95)"""


def stream_country_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining instruments per country and session, without double-counting corrections."""
    start_fn = partial(
        market.start_country_breadth,
        instruments=QueryInputs(spark, data_dir).instruments(),
    )
    return market.read_breadth(_run_replay(spark, data_dir, start_fn))


STREAM_COUNTRY_BREADTH_SQL = f"""
SELECT country, trade_date, count(*) AS ticker_count, count(*) FILTER (close_price >= open_price) AS up_count,
       count(*) FILTER (close_price < open_price) AS down_count, avg(close_price / open_price) AS mean_intraday
FROM ({CURRENT_BARS}) LEFT JOIN (SELECT DISTINCT * FROM instruments) USING (ticker)
WHERE open_price > 0 AND close_price > 0 GROUP BY ALL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and total, distinct and incomplete rows per fetch hour to detect provider issues."""
    return (
        _run_replay(spark, data_dir, monitoring.start_feed_health)
        .table(monitoring.FEED_HEALTH)
        .read()
    )


STREAM_FEED_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS landed_rows,
       count(DISTINCT (run_id, ticker, trade_date)) AS distinct_rows,
       count(DISTINCT (run_id, ticker, trade_date)) FILTER (NOT {IS_COMPLETE}) AS incomplete_rows,
       count(DISTINCT run_id) AS run_count
FROM quote_feed GROUP BY ALL"""


def stream_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run request by whether its first quote arrived within 30 minutes, late, or not at all."""
    warehouse = _run_replay(
        spark, data_dir, monitoring.start_run_delays, ("run_requests", "quote_feed")
    )
    return warehouse.table(monitoring.RUN_DELAYS).read().drop("requested_at")


STREAM_LATE_RUNS_SQL = """
SELECT run_id, min(fetched_at) AS first_fetched_at,
       CAST(floor((epoch_us(first_fetched_at) - epoch_us(requested_at)) / 1e6) AS BIGINT) AS delay_seconds,
       CASE WHEN delay_seconds IS NULL THEN 'no_feed' WHEN delay_seconds <= 1800 THEN 'on_time'
            ELSE 'late' END AS status
FROM run_requests LEFT JOIN quote_feed USING (run_id) GROUP BY run_id, requested_at"""
