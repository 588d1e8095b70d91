"""Data quality checks for the stored bars and the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics import bar_quality, feed_quality
from afterbell.operators.returns import deduplicate_bars
from afterbell.plans.publishing import quarantine_bars
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import IS_COMPLETE, LATEST_RECORDS, WITH_STORED
from afterbell.sources.warehouse import Warehouse


def audit_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with duplicate keys or missing from either stored table. Valid tables yield no rows."""
    data = QueryInputs(spark, data_dir)
    return bar_quality.audit_keys(data.table("daily_bars"), data.instruments())


AUDIT_WAREHOUSE_KEYS_SQL = """
WITH stored AS (
    SELECT ticker, count(*) AS bar_rows, count(DISTINCT trade_date) AS dates FROM daily_bars GROUP BY ticker)
SELECT ticker, 'repeated_bars' AS problem, bar_rows - dates AS row_count FROM stored WHERE bar_rows > dates
UNION ALL SELECT ticker, 'repeated_instrument', count(*) - 1 FROM instruments GROUP BY ticker HAVING count(*) > 1
UNION ALL SELECT ticker, 'no_instrument', dates FROM stored ANTI JOIN instruments USING (ticker)
UNION ALL SELECT DISTINCT ticker, 'no_bars', 1 FROM instruments ANTI JOIN stored USING (ticker)
UNION ALL SELECT ticker, 'single_bar', 1 FROM stored WHERE dates = 1"""


def bar_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bars with invalid prices or volumes and list the rules each one violates."""
    return quarantine_bars(
        Warehouse.temporary(spark), QueryInputs(spark, data_dir).table("daily_bars")
    )


BAR_SANITY_VIOLATIONS_SQL = """
SELECT DISTINCT ticker, trade_date, unnest(list_filter([
    CASE WHEN least(open_price, high_price, low_price, close_price, adj_close) <= 0 THEN 'non_positive_price' END,
    CASE WHEN high_price < low_price THEN 'high_below_low' END,
    CASE WHEN open_price > high_price OR open_price < low_price THEN 'open_outside_range' END,
    CASE WHEN close_price > high_price OR close_price < low_price THEN 'close_outside_range' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda name: name IS NOT NULL)) AS rule_name
FROM daily_bars"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in an instrument's bars while its market was open. Overnight returns across a gap span several days."""
    data = QueryInputs(spark, data_dir)
    bar_keys = deduplicate_bars(data.table("daily_bars"), values=())
    return bar_quality.find_trading_gaps(bar_keys, data.instruments())


MISSING_TRADING_DAYS_SQL = f"""{WITH_STORED},
located AS (SELECT * FROM ratios JOIN countries USING (ticker)),
listings AS (SELECT country, ticker, min(trade_date) AS since, max(trade_date) AS until FROM located GROUP BY ALL),
traded AS (SELECT country, trade_date AS open_on, count(*) AS tickers FROM located GROUP BY ALL),
open_days AS (
    SELECT country, open_on FROM traded JOIN listings USING (country) WHERE open_on BETWEEN since AND until
    GROUP BY country, open_on, tickers HAVING 2 * tickers >= count(*))
SELECT ticker, previous_date AS last_bar_date, trade_date AS next_bar_date, country,
       CAST(count(*) AS INT) AS missed_days
FROM located JOIN open_days USING (country) WHERE open_on > previous_date AND open_on < trade_date GROUP BY ALL"""


def stale_open_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag years in which an instrument's opens appear copied from the previous close, masking overnight returns."""
    return bar_quality.count_stale_opens(QueryInputs(spark, data_dir).bars())


STALE_OPEN_REPORT_SQL = f"""{WITH_STORED}
SELECT ticker, CAST(year(trade_date) AS INT) AS trade_year, count(*) AS compared_days,
       count(*) FILTER (open_price = previous_close) AS stale_days, stale_days / compared_days AS stale_share,
       compared_days >= 20 AND stale_share >= 0.5 AS suspect
FROM ratios WHERE previous_date IS NOT NULL GROUP BY ticker, trade_year"""


def overnight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overnight return outliers per instrument, which often indicate unadjusted stock splits."""
    return bar_quality.overnight_outliers(QueryInputs(spark, data_dir).usable_days())


OVERNIGHT_OUTLIERS_SQL = f"""{WITH_STORED},
usual AS (
    SELECT ticker, median(ln(overnight)) AS centre, mad(ln(overnight)) AS spread FROM days
    GROUP BY ticker HAVING count(*) >= 20 AND spread > 0)
SELECT ticker, trade_date, overnight, (ln(overnight) - centre) / spread AS score
FROM days JOIN usual USING (ticker) WHERE abs(ln(overnight) - centre) > 10 * spread"""


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, incomplete rows and dates dropped by cleaning for each ticker in the feed."""
    return feed_quality.compute_completeness(QueryInputs(spark, data_dir).quotes())


FEED_COMPLETENESS_SQL = f"""
SELECT ticker, CAST(sum(copies) AS BIGINT) AS landed_rows, count(*) AS distinct_rows,
       count(DISTINCT run_id) AS run_count,
       count(*) FILTER (coalesce(isnan(open_price), true)) AS missing_open,
       count(*) FILTER (coalesce(isnan(close_price), true)) AS missing_close,
       count(*) FILTER (coalesce(isnan(volume), true)) AS missing_volume,
       count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_rows, count(DISTINCT trade_date) AS date_count,
       date_count - count(DISTINCT trade_date) FILTER ({IS_COMPLETE}) AS lost_dates
FROM (SELECT *, count(*) AS copies FROM quote_feed GROUP BY ALL) GROUP BY ticker"""


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose close price the provider restated between downloads."""
    return feed_quality.find_restated_closes(QueryInputs(spark, data_dir).quotes())


QUOTE_RESTATEMENTS_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS place, close_price <> lag(close_price) OVER w AS changed
    FROM (SELECT DISTINCT * FROM quote_feed WHERE NOT isnan(close_price))
    WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, run_id))
SELECT ticker, trade_date, count(*) AS delivery_count, count(DISTINCT close_price) AS distinct_closes,
       count(*) FILTER (changed) AS change_count, arg_min(close_price, place) AS first_close,
       arg_max(close_price, place) AS last_close
FROM ordered GROUP BY ticker, trade_date HAVING distinct_closes > 1"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested and received tickers for each run that delivered quotes."""
    data = QueryInputs(spark, data_dir)
    return feed_quality.compute_request_coverage(
        data.requests(), data.quotes(), data.records()
    )


REQUEST_COVERAGE_SQL = f"""
WITH landed AS (
    SELECT run_id, ticker, count(DISTINCT trade_date) AS dates,
           count(DISTINCT trade_date) FILTER ({IS_COMPLETE}) AS complete
    FROM quote_feed GROUP BY ALL),
asked AS (
    SELECT DISTINCT run_id, unnest(tickers) AS ticker, true AS was_asked FROM run_requests
    SEMI JOIN landed USING (run_id)),
described AS (SELECT DISTINCT run_id, ticker, true AS was_described FROM instrument_records)
SELECT run_id, ticker, coalesce(dates, 0) AS date_count, coalesce(complete, 0) AS complete_count,
       was_described IS NOT NULL AS has_record,
       CASE WHEN was_asked IS NULL THEN 'not_requested' WHEN complete_count = 0 THEN 'no_quotes' ELSE 'ok' END AS status
FROM landed FULL JOIN asked USING (run_id, ticker) LEFT JOIN described USING (run_id, ticker)
WHERE ticker IS NOT NULL"""


def country_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the manual country mapping is needed, is redundant, or conflicts with the provider."""
    data = QueryInputs(spark, data_dir)
    return feed_quality.compare_country_sources(data.records(), data.fallback())


COUNTRY_SOURCE_AUDIT_SQL = f"""
SELECT ticker, nullif(answer.country, '') AS provider_country, kept.country AS fallback_country,
       CASE WHEN provider_country IS NULL THEN if(fallback_country IS NULL, 'unknown', 'fallback_only')
            WHEN fallback_country IS NULL THEN 'provider_only'
            ELSE if(provider_country = fallback_country, 'agree', 'conflict') END AS outcome
FROM ({LATEST_RECORDS}) answer FULL JOIN fallback_countries kept USING (ticker)"""


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly feed coverage, using sketches to avoid shuffling distinct values."""
    return feed_quality.estimate_monthly_coverage(QueryInputs(spark, data_dir).quotes())
