"""Queries that load the warehouse from landed quotes, provider records and staged files."""

import dataclasses
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from afterbell.analytics.bar_quality import build_bar_quality_rules
from afterbell.operators.consolidation import consolidate_quotes, get_download_times
from afterbell.operators.quotes import filter_complete_quotes, unpivot_frames
from afterbell.operators.requests import validate_requests
from afterbell.plans import refresh, specs, staged_loads, updates
from afterbell.plans.branches import run_in_parallel
from afterbell.queries.inputs import END_MONTH, START_MONTH, QueryInputs
from afterbell.queries.shared_sql import (
    INSTRUMENT_DIMENSION,
    FILLED_STACKED_ROWS,
    IS_COMPLETE,
    LATEST_FIRST,
    PUBLISHED_VALUE_COLUMNS,
    REQUESTED_BARS,
    RETURN_TABLE,
    UNPIVOTED_FRAMES,
    VALUE_COLUMNS,
    WITH_STORED,
    parse_month_sql,
    returns_sql,
)
from afterbell.schemas import INPUT_TABLES, PUBLISHED_BAR_NAMES, to_published
from afterbell.sources.endpoints import Endpoint, read_sources
from afterbell.sources.landed import find_input_source
from afterbell.sources.staging import read_csv, write_lines
from afterbell.sources.warehouse import Warehouse

LANDING_FORMATS = {
    "csv": Endpoint("csv", options={"sep": ";"}),
    "json": Endpoint("json"),
    "orc": Endpoint("orc"),
}
TABLE_FORMATS = {
    "bars": Endpoint("orc"),
    "instruments": Endpoint("orc"),
    "returns": Endpoint("json"),
}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild bars, instruments and returns, by default for all requested tickers, and read the return table."""
    data = QueryInputs(spark, data_dir)
    warehouse = warehouse or data.warehouse_for("quote_feed", bucketed=True)
    selected_tickers = data.tickers() if tickers is None else tickers
    refresh.refresh(
        warehouse,
        data.quotes(),
        data.records(),
        data.fallback(),
        selected_tickers,
        start_month,
        end_month,
    )
    return warehouse.table(specs.RETURNS).read()


_WITH_REFRESH = f"WITH {returns_sql(REQUESTED_BARS)}, names AS ({INSTRUMENT_DIMENSION})"
FULL_REFRESH_SQL = f"{_WITH_REFRESH} {RETURN_TABLE}"


def refresh_across_formats(
    spark: SparkSession,
    data_dir: str,
    landings: Mapping[str, Endpoint] = LANDING_FORMATS,
    storage: Mapping[str, Endpoint] = TABLE_FORMATS,
) -> DataFrame:
    """Land quotes in several formats, round-robin by run, then refresh from those files into the `storage` formats.

    Each return row records the `source_format` of its selected quote. Endpoints without a path get a temporary one.
    CSV and JSON are gzipped unless their options set `compression`.
    """
    data = QueryInputs(spark, data_dir)
    storage = {name: endpoint.compressed() for name, endpoint in storage.items()}
    warehouse = data.warehouse_for("quote_feed", bucketed=True, storage=storage)
    sources, writes = {}, {}
    for index, (name, landing) in enumerate(landings.items()):
        path = landing.path or warehouse.folder("landing", f"turn_{index}")
        sources[name] = dataclasses.replace(landing, path=path).compressed()
        writes[name] = partial(
            sources[name].write,
            data.quotes().filter(pmod("run_id", len(landings)) == index),
        )
    run_in_parallel(spark, writes)
    quotes = read_sources(
        spark, sources, INPUT_TABLES["quote_feed"], label="source_format"
    )
    filter_args = data.tickers(), START_MONTH, END_MONTH
    refresh.refresh(
        warehouse,
        quotes,
        data.records(),
        data.fallback(),
        *filter_args,
        carry=["source_format"],
    )
    return warehouse.table(specs.RETURNS).read()


REFRESH_ACROSS_FORMATS_SQL = f"""
SELECT refreshed.*, {list(LANDING_FORMATS)}[(run_id % 3 + 3) % 3 + 1] AS source_format
FROM ({FULL_REFRESH_SQL}) refreshed
JOIN ({REQUESTED_BARS}) winners ON refreshed.Ticker = winners.ticker AND "Date" = trade_date"""


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Stop a refresh after the bar table is written, resume it, and report row counts per instrument."""
    data = QueryInputs(spark, data_dir)
    warehouse = data.warehouse_for("quote_feed", bucketed=True)
    refresh_args = (
        warehouse,
        data.quotes(),
        data.records(),
        data.fallback(),
        data.tickers(),
        start_month,
        end_month,
    )
    refresh.refresh(*refresh_args, refresh_id="resumed", stop_after=specs.BARS.name)
    refresh.refresh(*refresh_args, refresh_id="resumed")
    return refresh.build_refresh_report(warehouse)


RESUME_STOPPED_REFRESH_SQL = f"""{_WITH_REFRESH}
SELECT ticker, count(trade_date) AS bar_rows, count(overnight) AS return_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM names LEFT JOIN ratios USING (ticker) GROUP BY ticker"""


def ingest_price_history(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start_month: str = START_MONTH,
    end_month: str = END_MONTH,
) -> DataFrame:
    """Load the latest complete quote for each requested ticker and date into the bar table via CSV staging."""
    data = QueryInputs(spark, data_dir)
    selected_tickers = data.tickers() if tickers is None else tickers
    warehouse = data.warehouse_for("quote_feed", bucketed=True)
    return refresh.ingest_prices(
        warehouse, data.quotes(), selected_tickers, start_month, end_month
    )


INGEST_PRICE_HISTORY_SQL = f"""
SELECT ticker AS Ticker, trade_date AS "Date", {PUBLISHED_VALUE_COLUMNS} FROM ({REQUESTED_BARS})"""


def ingest_instrument_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name and country of each requested ticker into the instrument table via CSV staging."""
    data = QueryInputs(spark, data_dir)
    return refresh.ingest_instruments(
        Warehouse.temporary(spark), data.records(), data.fallback(), data.tickers()
    )


INGEST_INSTRUMENT_DIMENSION_SQL = f"""
SELECT ticker AS Ticker, short_name AS Name, country AS Country FROM ({INSTRUMENT_DIMENSION})"""


def stock_returns(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output_table: str = specs.RETURNS.name,
) -> DataFrame:
    """Write the return table: daily and cumulative intraday and overnight ratios, with name and country."""
    warehouse = warehouse or Warehouse.temporary(spark)
    for table_name in ("daily_bars", "instruments"):
        warehouse.attach(
            f"input_{table_name}",
            find_input_source(spark, data_dir, table_name),
            INPUT_TABLES[table_name],
        )
    return refresh.build_returns(
        warehouse, output_table, "input_daily_bars", "input_instruments"
    )


STOCK_RETURNS_SQL = f"{WITH_STORED} {RETURN_TABLE}"


def returns_from_bucketed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars and instruments bucketed by ticker, then build the return table from them without a shuffle."""
    data = QueryInputs(spark, data_dir)
    warehouse = data.warehouse_for("daily_bars", bucketed=True)
    updates.init_input_tables(warehouse, data.table("daily_bars"), data.instruments())
    return refresh.build_returns(warehouse, has_repeats=False)


RETURNS_FROM_BUCKETED_TABLES_SQL = STOCK_RETURNS_SQL


def load_checked_bars(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Load bars, counting data quality violations during the write; reject the load if they exceed `tolerance`."""
    data = QueryInputs(spark, data_dir)
    warehouse = data.warehouse_for("daily_bars")
    updates.init_bar_table(
        warehouse, data.table("daily_bars"), build_bar_quality_rules(tolerance)
    )
    metrics = warehouse.table(specs.BARS).tally()
    violation_counts = [
        (rule_name, metrics.rows, count, count / metrics.rows)
        for rule_name, count in metrics.faults.items()
        if metrics.rows
    ]
    return spark.createDataFrame(
        violation_counts,
        "rule_name string, bar_rows long, broken_rows long, broken_share double",
    )


LOAD_CHECKED_BARS_SQL = """
SELECT rule_name, count(*) AS bar_rows, count(*) FILTER (broken) AS broken_rows, broken_rows / bar_rows AS broken_share
FROM (
    SELECT least(open_price, high_price, low_price, close_price, adj_close) <= 0 AS non_positive_price,
           high_price < low_price AS high_below_low, volume < 0 AS negative_volume,
           open_price NOT BETWEEN low_price AND high_price AS open_outside_range,
           close_price NOT BETWEEN low_price AND high_price AS close_outside_range
    FROM (SELECT DISTINCT * FROM daily_bars))
UNPIVOT (broken FOR rule_name IN (COLUMNS(*))) GROUP BY rule_name"""


def clean_wide_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage wide downloads as CSV with one complete bar per run, ticker and date, and read the files back."""
    quotes = filter_complete_quotes(
        unpivot_frames(QueryInputs(spark, data_dir).table("quote_frames"))
    )
    bars = to_published(quotes.select("run_id", *PUBLISHED_BAR_NAMES))
    return read_csv(
        spark, Warehouse.temporary(spark).stage("wide_bars", bars), bars.schema
    )


CLEAN_WIDE_QUOTES_SQL = f"""
SELECT run_id, ticker AS Ticker, trade_date AS "Date", {PUBLISHED_VALUE_COLUMNS}
FROM ({UNPIVOTED_FRAMES}) WHERE {IS_COMPLETE}"""


def load_staged_bar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from staged bar files into a typed table, routing malformed lines to a reject table."""
    data = QueryInputs(spark, data_dir)
    return staged_loads.load_bar_files(
        data.warehouse_for("bar_csv_lines"), data.lines("bar_csv_lines")
    )


def _fields_sql(table_name: str, unquoted_field_pattern: str) -> str:
    """Build SQL that selects correctly quoted CSV lines and splits them into unquoted `fields`."""
    field_pattern = f'("(?:[^"]|"")*"|{unquoted_field_pattern}),'
    return f"""
SELECT run_id, line_no, line_text,
       [if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
           FOR raw IN regexp_extract_all(line_text || ',', '{field_pattern}', 1)] AS fields
FROM {table_name} WHERE regexp_full_match(line_text || ',', '(?:{field_pattern})+')"""


_VALID_BAR_LINES = f"""
WITH lines AS ({_fields_sql("bar_csv_lines", '(?:[^",][^,]*)?')}),
headers AS (
    SELECT run_id, fields AS header FROM lines
    WHERE line_no = 1
      AND list_sort(fields) = ['Adj Close', 'Close', 'Date', 'High', 'Low', 'Open', 'Ticker', 'Volume']),
named AS (
    SELECT run_id, line_no, fields[list_position(header, 'Ticker')] AS ticker,
           fields[list_position(header, 'Date')] AS day,
           [fields[list_position(header, name)] FOR name IN ['Adj Close', 'Close', 'High', 'Low', 'Open', 'Volume']]
               AS texts
    FROM lines JOIN headers USING (run_id) WHERE line_no <> 1 AND len(fields) = 8),
typed AS (
    SELECT run_id, line_no, ticker, try_cast(day AS DATE) AS trade_date,
           [try_cast(text AS DOUBLE) FOR text IN texts] AS numbers
    FROM named
    WHERE ticker <> '' AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND list_bool_and([regexp_full_match(text, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          FOR text IN texts]))
SELECT run_id, line_no, ticker AS Ticker, trade_date AS "Date", numbers[1] AS Adj_Close, numbers[2] AS "Close",
       numbers[3] AS High, numbers[4] AS Low, numbers[5] AS "Open", numbers[6] AS Volume
FROM typed WHERE year(trade_date) > 0 AND list_bool_and([coalesce(isfinite(number), false) FOR number IN numbers])"""
LOAD_STAGED_BAR_CSV_SQL = f"SELECT * EXCLUDE (line_no) FROM ({_VALID_BAR_LINES})"


def consolidate_landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete quote for each ticker and date across the feed, wide, stacked and CSV sources."""
    data = QueryInputs(spark, data_dir)
    sources = (
        data.quotes(),
        data.table("quote_frames"),
        data.table("stacked_quotes"),
        data.lines("bar_csv_lines"),
    )
    return consolidate_quotes(
        *sources, get_download_times(data.table("run_downloads"), data.requests())
    )


CONSOLIDATE_LANDED_QUOTES_SQL = f"""
WITH untimed AS (
    SELECT run_id, ticker, trade_date, {VALUE_COLUMNS}, 'wide' AS landed_as FROM ({UNPIVOTED_FRAMES})
    UNION ALL SELECT run_id, ticker, trade_date, {VALUE_COLUMNS}, 'stacked' FROM ({FILLED_STACKED_ROWS})
    UNION ALL SELECT run_id, Ticker, "Date", "Open", High, Low, "Close", Adj_Close, Volume, 'csv'
    FROM ({LOAD_STAGED_BAR_CSV_SQL})),
landed AS (
    SELECT *, 'feed' AS landed_as FROM quote_feed
    UNION ALL BY NAME SELECT untimed.*, coalesce(fetched_at, requested_at) AS fetched_at
    FROM untimed LEFT JOIN run_requests USING (run_id) LEFT JOIN (SELECT DISTINCT * FROM run_downloads) USING (run_id))
SELECT ticker, trade_date, {VALUE_COLUMNS}, run_id, fetched_at, landed_as
FROM landed WHERE trade_date IS NOT NULL AND {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date {LATEST_FIRST}, (landed_as, {VALUE_COLUMNS}) DESC) = 1"""


def load_staged_instrument_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from staged instrument files with text unchanged, routing malformed lines to a reject table."""
    lines = QueryInputs(spark, data_dir).table("instrument_csv_lines")
    return staged_loads.load_instrument_files(Warehouse.temporary(spark), lines)


_VALID_INSTRUMENT_LINES = f"""
WITH lines AS ({_fields_sql("instrument_csv_lines", '[^",]*')})
SELECT run_id, line_no, fields[1] AS Ticker, nullif(fields[2], '') AS Name, nullif(fields[3], '') AS Country
FROM lines
WHERE line_no <> 1 AND len(fields) = 3 AND fields[1] <> ''
  AND run_id IN (SELECT run_id FROM lines WHERE line_no = 1 AND line_text = 'Ticker,Name,Country')"""
LOAD_STAGED_INSTRUMENT_CSV_SQL = (
    f"SELECT * EXCLUDE (line_no) FROM ({_VALID_INSTRUMENT_LINES})"
)


def refresh_from_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged lines to files, rebuild all three tables from only those files, and read the return table."""
    data = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing_dirs = {
        name: warehouse.folder("landing", name)
        for name in ("bar_csv_lines", "instrument_csv_lines")
    }
    for name, landing_dir in landing_dirs.items():
        write_lines(data.table(name), landing_dir)
    return staged_loads.refresh_from_files(warehouse, *landing_dirs.values())


_LAST_LINE_ORDER = "ORDER BY run_id DESC, line_no DESC"
_LATEST_BARS = f"""
SELECT Ticker AS ticker, "Date" AS trade_date, "Open" AS open_price, "Close" AS close_price
FROM ({_VALID_BAR_LINES}) QUALIFY row_number() OVER (PARTITION BY Ticker, "Date" {_LAST_LINE_ORDER}) = 1"""
REFRESH_FROM_STAGED_FILES_SQL = f"""
WITH {returns_sql(_LATEST_BARS)},
names AS (
    SELECT Ticker AS ticker, Name AS short_name, Country AS country
    FROM ({_VALID_INSTRUMENT_LINES}) QUALIFY row_number() OVER (PARTITION BY Ticker {_LAST_LINE_ORDER}) = 1)
{RETURN_TABLE}"""


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request's tickers and month range before a refresh uses them."""
    return validate_requests(QueryInputs(spark, data_dir).requests())


VALIDATE_RUN_REQUESTS_SQL = f"""
WITH bounded AS (
    SELECT *, CASE WHEN start_month >= '1900' THEN {parse_month_sql("start_month")} END AS start_date,
           CASE WHEN end_month >= '1900' THEN {parse_month_sql("end_month")} END AS end_date,
           [ticker FOR ticker IN tickers IF ticker <> ''] AS named
    FROM run_requests)
SELECT run_id, start_date, end_date, CAST(coalesce(list_unique(named), 0) AS INT) AS ticker_count,
       CASE WHEN tickers IS NULL OR start_month IS NULL OR end_month IS NULL THEN 'missing_parameter'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_month'
            WHEN end_date <= start_date THEN 'empty_range'
            WHEN len(tickers) = 0 OR len(named) < len(tickers) THEN 'bad_tickers'
            ELSE 'ok' END AS status
FROM bounded"""


def returns_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for all run requests in one job, using each run's own quotes, tickers and month range."""
    data = QueryInputs(spark, data_dir)
    return updates.overwrite_run_returns(
        data.warehouse_for("quote_feed"), data.requests(), data.quotes()
    )


_RUN_BARS = f"""
SELECT DISTINCT quote_feed.* FROM quote_feed JOIN run_requests USING (run_id)
WHERE {IS_COMPLETE} AND list_contains(tickers, ticker)
  AND trade_date >= {parse_month_sql("start_month")} AND trade_date < {parse_month_sql("end_month")}"""
RETURNS_PER_RUN_SQL = f"""
WITH {returns_sql(_RUN_BARS, "run_id, ticker")}
SELECT run_id, ticker AS Ticker, trade_date AS "Date", intraday AS IntradReturn, overnight AS OvernigtReturn,
       intraday_cumul AS IntradReturnCumul, overnight_cumul AS OvernigtReturnCumul
FROM compounded"""
