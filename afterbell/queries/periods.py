"""Queries on the persistence of the overnight effect across time periods and market conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from afterbell.analytics import conditions, periods
from afterbell.queries.inputs import BENCHMARK, QueryInputs
from afterbell.queries.shared_sql import TICKER_WINDOW, WITH_STORED

_MEAN_RATIOS = "avg(intraday) AS mean_intraday, avg(overnight) AS mean_overnight"
_WITH_MONTHS = f"""{WITH_STORED},
months AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*) AS day_count,
           product(intraday) AS intraday_growth, product(overnight) AS overnight_growth
    FROM days GROUP BY ALL)"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date intraday and overnight growth per instrument."""
    return periods.monthly_returns(QueryInputs(spark, data_dir).usable_days())


MONTHLY_RETURNS_SQL = f"""{_WITH_MONTHS}
SELECT *, product(intraday_growth) OVER w AS intraday_ytd, product(overnight_growth) OVER w AS overnight_ytd
FROM months WINDOW w AS (PARTITION BY ticker, year(month_start) ORDER BY month_start)"""


def overnight_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly growth by quintile of the previous month's overnight growth."""
    return periods.compute_momentum_quintiles(
        QueryInputs(spark, data_dir).usable_days()
    )


OVERNIGHT_MOMENTUM_SQL = f"""{_WITH_MONTHS},
ranked AS (
    SELECT later.*, count(*) OVER (PARTITION BY later.month_start) AS size,
           row_number() OVER (PARTITION BY later.month_start ORDER BY round(earlier.overnight_growth, 9), later.ticker)
               AS place
    FROM months later
    JOIN months earlier ON earlier.ticker = later.ticker AND earlier.month_start + INTERVAL 1 MONTH = later.month_start)
SELECT month_start, CAST(5 * (place - 1) // size + 1 AS INT) AS quintile, count(*) AS ticker_count,
       avg(intraday_growth) AS mean_intraday_growth, avg(overnight_growth) AS mean_overnight_growth
FROM ranked GROUP BY ALL"""


def yearly_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year persistence of instruments' overnight outperformance per region."""
    data = QueryInputs(spark, data_dir)
    return periods.compute_yearly_persistence(data.usable_days(), data.places())


YEARLY_PERSISTENCE_SQL = f"""{WITH_STORED},
years AS (
    SELECT ticker, CAST(year(trade_date) AS INT) AS trade_year,
           round(product(overnight) - product(intraday), 9) > 0 AS won
    FROM days GROUP BY ALL)
SELECT region_name, trade_year, count(*) AS ticker_count, count(*) FILTER (won) AS winner_count,
       count(*) FILTER (won_before) AS prior_winner_count, count(*) FILTER (won_before AND won) AS repeat_winner_count
FROM years
LEFT JOIN (SELECT ticker, trade_year + 1 AS trade_year, won AS won_before FROM years) USING (ticker, trade_year)
LEFT JOIN places USING (ticker)
GROUP BY ALL"""


def country_cumulative_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily equal-weighted cumulative intraday and overnight returns per country."""
    data = QueryInputs(spark, data_dir)
    return periods.compute_country_curves(data.usable_days(), data.instruments())


COUNTRY_CUMULATIVE_CURVES_SQL = f"""{WITH_STORED}
SELECT *, product(mean_intraday) OVER w AS intraday_cumul, product(mean_overnight) OVER w AS overnight_cumul
FROM (
    SELECT country, trade_date, count(*) AS ticker_count, {_MEAN_RATIOS}
    FROM days JOIN countries USING (ticker) GROUP BY ALL)
WINDOW w AS (PARTITION BY country ORDER BY trade_date)"""


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of mean ratios over region, market class and year for dashboard drill-downs."""
    data = QueryInputs(spark, data_dir)
    return periods.build_market_cube(data.usable_days(), data.places())


MARKET_ROLLUP_SQL = f"""{WITH_STORED}
SELECT CAST(grouping(region_name, market_class, trade_year) AS INT) AS grouping_level, region_name, market_class,
       trade_year, count(DISTINCT ticker) AS ticker_count, count(*) AS day_count, {_MEAN_RATIOS}
FROM (SELECT *, CAST(year(trade_date) AS INT) AS trade_year FROM days LEFT JOIN places USING (ticker))
GROUP BY CUBE (region_name, market_class, trade_year) HAVING count(*) > 0"""


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and holiday returns with single-night returns, by weekday."""
    return conditions.compute_calendar_effects(
        QueryInputs(spark, data_dir).usable_days()
    )


CALENDAR_EFFECTS_SQL = f"""{WITH_STORED}
SELECT CAST(isodow(trade_date) AS INT) AS weekday_no, CAST(least(trade_date - previous_date, 5) AS INT) AS nights,
       count(*) AS day_count, {_MEAN_RATIOS}, count(*) FILTER (overnight >= 1) / count(*) AS overnight_share
FROM days GROUP BY ALL"""


def market_condition_returns(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute mean ratios per region with the benchmark above and below its quarterly moving average."""
    data = QueryInputs(spark, data_dir)
    benchmark_bars = data.bars().filter(col("ticker") == benchmark)
    daily_returns = data.usable_days()
    regions = data.places()
    return conditions.compute_returns_by_trend(daily_returns, benchmark_bars, regions)


MARKET_CONDITION_RETURNS_SQL = f"""{WITH_STORED},
trend AS (
    SELECT trade_date AS known_on, avg(close_price) OVER (ORDER BY trade_date ROWS 62 PRECEDING) AS moving_average,
           if(round(close_price - moving_average, 6) < 0, 'falling', 'rising') AS market_state
    FROM bars WHERE ticker = '{BENCHMARK}')
SELECT region_name, market_state, count(*) AS day_count, {_MEAN_RATIOS}
FROM days ASOF JOIN trend ON trade_date > known_on LEFT JOIN places USING (ticker) GROUP BY ALL"""


def volume_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratios per region by the previous day's volume band (heavy, normal or light)."""
    data = QueryInputs(spark, data_dir)
    return conditions.compute_returns_by_volume(
        data.bars(also=["volume"]), data.places()
    )


VOLUME_EFFECT_SQL = f"""{WITH_STORED},
volumes AS (
    SELECT ticker, trade_date, lag(volume) OVER ({TICKER_WINDOW}) AS latest, lag(volume, 21) OVER ({TICKER_WINDOW}) AS oldest,
           sum(volume) OVER ({TICKER_WINDOW} ROWS BETWEEN 21 PRECEDING AND 2 PRECEDING) AS usual
    FROM bars)
SELECT region_name,
       CASE WHEN 20 * latest >= 1.5 * usual THEN 'heavy' WHEN 20 * latest < 0.5 * usual THEN 'light'
            ELSE 'normal' END AS volume_band,
       count(*) AS day_count, {_MEAN_RATIOS}
FROM days JOIN volumes USING (ticker, trade_date) LEFT JOIN places USING (ticker)
WHERE oldest IS NOT NULL AND latest > 0 AND usual > 0 GROUP BY ALL"""
