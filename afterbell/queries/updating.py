"""Queries that update warehouse tables in place and serve the dashboard from them."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from afterbell.functions.dates import MonthRange, parse_month
from afterbell.operators import returns
from afterbell.operators.requests import get_requested_tickers
from afterbell.plans import maintenance, publishing, refresh, schedule, specs, updates
from afterbell.queries.inputs import START_MONTH, QueryInputs
from afterbell.queries.shared_sql import (
    PARSED_RECORDS,
    CURRENT_BARS,
    TICKER_WINDOW,
    IS_COMPLETE,
    LATEST_FIRST,
    RETURN_TABLE,
    VALUE_COLUMNS,
    WITH_STORED,
    returns_sql,
)
from afterbell.schemas import from_published, to_published
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.warehouse import Warehouse

NEW_MONTH = "2024-12"
LOADED_MONTHS = ("2024-11", "2024-12")
# Run times for one full refresh followed by two incremental updates.
JOB_TIMES = tuple(datetime(2025, month, 2, 6) for month in (2, 3, 4))
DASHBOARD_COUNTRY = "Veloria"
DASHBOARD_START_MONTH = "2022-07"
DASHBOARD_END_MONTH = "2024-07"


def _create_warehouse_with_bars(
    spark: SparkSession, data_dir: str, merging: Sequence[str] = ()
) -> Warehouse:
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse_for("daily_bars", bucketed=True, merging=merging)
    updates.init_bar_table(warehouse, inputs.table("daily_bars"))
    return warehouse


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quote feed into the bar table and mark each bar as inserted, updated or unchanged."""
    warehouse = _create_warehouse_with_bars(spark, data_dir, merging=["quote_feed"])
    return updates.merge_quotes(warehouse, QueryInputs(spark, data_dir).quotes())


UPSERT_BARS_SQL = f"""
WITH stored AS (SELECT DISTINCT ticker, trade_date, struct_pack({VALUE_COLUMNS}) AS old_bar FROM daily_bars),
fresh AS (SELECT ticker, trade_date, struct_pack({VALUE_COLUMNS}) AS new_bar FROM ({CURRENT_BARS}))
SELECT ticker, trade_date, unnest(coalesce(new_bar, old_bar)),
       CASE WHEN old_bar IS NULL THEN 'inserted' WHEN new_bar <> old_bar THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN fresh USING (ticker, trade_date)"""


def upsert_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert instruments from the latest parseable provider records. Missing values never overwrite existing ones."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates.init_instrument_table(warehouse, inputs.instruments())
    return updates.merge_records(warehouse, inputs.records(), inputs.fallback())


UPSERT_INSTRUMENTS_SQL = f"""
WITH stored AS (SELECT DISTINCT *, true AS was_stored FROM instruments),
fresh AS (
    SELECT * FROM ({PARSED_RECORDS}) WHERE readable
    QUALIFY row_number() OVER (PARTITION BY ticker {LATEST_FIRST}) = 1),
merged AS (
    SELECT ticker, was_stored, stored.short_name AS old_name, stored.country AS old_country,
           coalesce(nullif(fresh.short_name, ''), stored.short_name) AS short_name,
           coalesce(nullif(fresh.country, ''), stored.country, kept.country) AS country
    FROM stored FULL JOIN fresh USING (ticker) LEFT JOIN fallback_countries kept USING (ticker))
SELECT ticker, short_name, country,
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN short_name IS DISTINCT FROM old_name OR country IS DISTINCT FROM old_country THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged"""


def propagate_instrument_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update bars, instruments and returns in one job, propagating a new name or country to all of a ticker's rows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse_for(
        "daily_bars", bucketed=True, merging=["quote_feed"]
    )
    updates.init_return_table(
        warehouse,
        *updates.init_input_tables(
            warehouse, inputs.table("daily_bars"), inputs.instruments()
        ),
    )
    return updates.update_tables(
        warehouse, inputs.quotes(), inputs.records(), inputs.fallback()
    )


PROPAGATE_INSTRUMENT_CHANGES_SQL = f"""
SELECT new.*, old.Ticker IS NOT NULL AND (new.Name, new.Country) IS DISTINCT FROM (old.Name, old.Country) AS relabelled
FROM (WITH {returns_sql(UPSERT_BARS_SQL)}, names AS ({UPSERT_INSTRUMENTS_SQL}) {RETURN_TABLE}) new
LEFT JOIN ({WITH_STORED} {RETURN_TABLE}) old ON new.Ticker = old.Ticker AND new."Date" = old."Date"
"""


def append_monthly_returns(
    spark: SparkSession, data_dir: str, new_month: str = NEW_MONTH
) -> DataFrame:
    """Build the return table from bars before `new_month`, then append that month and return the new rows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bars = inputs.table("daily_bars")
    instruments = inputs.instruments()
    historical_bars = returns.deduplicate_bars(
        bars.filter(col("trade_date") < parse_month(new_month))
    )
    updates.init_return_table(warehouse, historical_bars, instruments)
    return updates.append_returns(warehouse, bars, instruments, new_month)


APPEND_MONTHLY_RETURNS_SQL = (
    f"{WITH_STORED} {RETURN_TABLE} WHERE trade_date >= DATE '{NEW_MONTH}-01'"
)


def compact_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest months one at a time, compact their partitions and return the bucketed bar table."""
    inputs = QueryInputs(spark, data_dir)
    boundaries = [*map(parse_month, LOADED_MONTHS), date.max]
    warehouse = inputs.warehouse_for("daily_bars", bucketed=True)
    bars = inputs.table("daily_bars")
    updates.init_bar_table(warehouse, bars.filter(col("trade_date") < boundaries[0]))
    table = warehouse.table(specs.BARS)
    for start, end in pairwise(boundaries):
        table.append(
            to_published(
                bars.filter(MonthRange(start, end).contains("trade_date")).distinct()
            )
        )
    maintenance.compact_table(warehouse, specs.BARS, most_writes=1)
    return from_published(table.read()).select(*bars.columns)


COMPACT_MONTHLY_LOADS_SQL = "SELECT DISTINCT * FROM daily_bars"


def returns_after_rearranging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate bars and instruments to a bucketed layout, convert bars from Parquet to ORC, then build the returns."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse_for("daily_bars")
    bars, _ = updates.init_input_tables(
        warehouse, inputs.table("daily_bars"), inputs.instruments()
    )
    layout = warehouse.layout.bucketed_for(
        bars.count(), spark.sparkContext.defaultParallelism
    )
    bucketed_warehouse = maintenance.rearrange(
        warehouse, layout, {specs.BARS.name: Endpoint("orc")}
    )
    return refresh.build_returns(bucketed_warehouse, has_repeats=False)


RETURNS_AFTER_REARRANGING_SQL = f"{WITH_STORED} {RETURN_TABLE}"


def restate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply provider corrections to existing bars and return the daily ratios that changed."""
    warehouse = _create_warehouse_with_bars(spark, data_dir, merging=["quote_feed"])
    return updates.apply_corrections(warehouse, QueryInputs(spark, data_dir).quotes())


RESTATE_RETURNS_SQL = f"""{WITH_STORED},
corrected AS (
    SELECT ticker, trade_date, intraday AS old_intraday, overnight AS old_overnight,
           coalesce(fresh.open_price, ratios.open_price) AS open_price,
           coalesce(fresh.close_price, ratios.close_price) AS close_price
    FROM ratios LEFT JOIN ({CURRENT_BARS}) fresh USING (ticker, trade_date))
SELECT ticker, trade_date, old_intraday, close_price / nullif(open_price, 0) AS new_intraday, old_overnight,
       open_price / nullif(lag(close_price) OVER ({TICKER_WINDOW}), 0) AS new_overnight
FROM corrected
QUALIFY old_intraday IS DISTINCT FROM new_intraday OR old_overnight IS DISTINCT FROM new_overnight"""


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ticker's name and country history as numbered versions with validity periods (SCD Type 2)."""
    return publishing.publish_instrument_history(
        Warehouse.temporary(spark), QueryInputs(spark, data_dir).records()
    )


INSTRUMENT_HISTORY_SQL = f"""
WITH named AS (SELECT * REPLACE (nullif(country, '') AS country) FROM ({PARSED_RECORDS}) WHERE short_name <> ''),
marked AS (
    SELECT *, short_name IS DISTINCT FROM lag(short_name) OVER w
              OR country IS DISTINCT FROM lag(country) OVER w AS is_new
    FROM named WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at, run_id)),
numbered AS (
    SELECT *, CAST(count_if(is_new) OVER (PARTITION BY ticker ORDER BY fetched_at, run_id) AS INT) AS version_no
    FROM marked)
SELECT ticker, version_no, short_name, country, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to, count(*) AS record_count
FROM numbered GROUP BY ticker, version_no, short_name, country"""


def publish_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one cumulative return per ticker, month and component, the grain the dashboard charts need."""
    inputs = QueryInputs(spark, data_dir)
    bars = inputs.bars()
    instruments = inputs.instruments()
    return publishing.publish_extract(Warehouse.temporary(spark), bars, instruments)


PUBLISH_DASHBOARD_EXTRACT_SQL = f"""{WITH_STORED}
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, component, short_name, country,
       trade_date AS as_of_date,
       product(ratio) FILTER (ratio > 0) OVER (PARTITION BY ticker, component ORDER BY trade_date) AS cumulative
FROM return_parts LEFT JOIN names USING (ticker)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, month_start)"""


def dashboard_window_returns(
    spark: SparkSession,
    data_dir: str,
    country: str = DASHBOARD_COUNTRY,
    start_month: str = DASHBOARD_START_MONTH,
    end_month: str = DASHBOARD_END_MONTH,
) -> DataFrame:
    """Filter the bar table by the dashboard's country and month range, and compound returns from the range start."""
    instruments = QueryInputs(spark, data_dir).instruments()
    return publishing.compute_window_returns(
        _create_warehouse_with_bars(spark, data_dir),
        instruments,
        country,
        start_month,
        end_month,
    )


_WINDOW_BARS = f"""
SELECT DISTINCT * FROM daily_bars
WHERE trade_date >= DATE '{DASHBOARD_START_MONTH}-01' AND trade_date < DATE '{DASHBOARD_END_MONTH}-01'
  AND ticker IN (SELECT ticker FROM instruments WHERE country = '{DASHBOARD_COUNTRY}')"""
DASHBOARD_WINDOW_RETURNS_SQL = f"""
WITH {returns_sql(_WINDOW_BARS)} SELECT ticker, trade_date, intraday_cumul, overnight_cumul FROM compounded"""


def run_monthly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and two monthly updates, then read the returns with each row's last revision date."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse_for("quote_feed", bucketed=True)
    initial_requests = inputs.requests().filter(
        col("requested_at") < lit(JOB_TIMES[0].isoformat()).cast("timestamp_ntz")
    )
    schedule.start(
        warehouse,
        inputs.quotes(),
        get_requested_tickers(initial_requests),
        START_MONTH,
        JOB_TIMES[0],
    )
    for run_time in JOB_TIMES[1:]:
        schedule.update(warehouse, inputs.quotes(), run_time)
    return warehouse.table(specs.DATED_RETURNS).read()


_JOB_BARS = f"""
SELECT job, quote_feed.* FROM quote_feed
JOIN (SELECT unnest([{", ".join(f"TIMESTAMP '{run_time}'" for run_time in JOB_TIMES)}]) AS job)
  ON fetched_at < job AND trade_date < date_trunc('month', job)
WHERE {IS_COMPLETE} AND trade_date >= DATE '{START_MONTH}-01' AND ticker <> ''
  AND ticker IN (SELECT unnest(tickers) FROM run_requests WHERE requested_at < TIMESTAMP '{JOB_TIMES[0]}')
QUALIFY row_number() OVER (PARTITION BY job, ticker, trade_date {LATEST_FIRST}) = 1"""
RUN_MONTHLY_UPDATES_SQL = f"""
WITH {returns_sql(_JOB_BARS, "job, ticker")},
compared AS (
    SELECT *, (lag(job) OVER w + INTERVAL 1 MONTH, lag(intraday) OVER w, lag(overnight) OVER w)
              IS DISTINCT FROM (job, intraday, overnight) AS is_revised
    FROM compounded WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY job))
SELECT ticker AS Ticker, trade_date AS "Date", intraday AS IntradReturn, overnight AS OvernigtReturn,
       intraday_cumul AS IntradReturnCumul, overnight_cumul AS OvernigtReturnCumul,
       CAST(max(job) FILTER (is_revised) OVER (PARTITION BY ticker, trade_date) AS DATE) AS revised_on
FROM compared QUALIFY job = TIMESTAMP '{JOB_TIMES[-1]}'"""
