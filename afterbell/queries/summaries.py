"""Summary queries comparing overnight and intraday returns by instrument and region."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics import summaries
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import WITH_STORED, snap_to_zero_sql

_WITH_GAPS = f"""{WITH_STORED},
gaps AS (SELECT *, {snap_to_zero_sql("overnight_cumul - intraday_cumul", 1e-9)} AS gap FROM finals)"""


def average_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean intraday and overnight return ratios for each instrument."""
    return summaries.average_returns(QueryInputs(spark, data_dir).return_rows())


AVERAGE_RETURNS_SQL = f"""{WITH_STORED}
SELECT ticker, count(*) AS day_count, avg(intraday) AS mean_intraday, avg(overnight) AS mean_overnight
FROM return_rows GROUP BY ticker"""


def positive_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's share of days with a non-negative return intraday, overnight and in both periods."""
    return summaries.compute_gain_shares(QueryInputs(spark, data_dir).return_rows())


POSITIVE_DAY_SHARE_SQL = f"""{WITH_STORED}
SELECT ticker, count(*) AS day_count, count(*) FILTER (intraday >= 1) / count(*) AS intraday_share,
       count(*) FILTER (overnight >= 1) / count(*) AS overnight_share,
       count(*) FILTER (intraday >= 1 AND overnight >= 1) / count(*) AS both_share
FROM return_rows GROUP BY ticker"""


def period_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's cumulative intraday and overnight return ratios over the full period."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.compute_period_totals(inputs.return_rows(), inputs.instruments())


PERIOD_CUMULATIVE_RETURNS_SQL = f"""{WITH_STORED}
SELECT ticker, short_name, country, first_date, last_date, intraday_cumul, overnight_cumul
FROM finals LEFT JOIN names USING (ticker)"""


def return_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's overnight minus intraday cumulative return, flagging gaps that are not positive."""
    return summaries.divergence(QueryInputs(spark, data_dir).return_rows())


RETURN_DIVERGENCE_SQL = f"""{_WITH_GAPS}
SELECT ticker, intraday_cumul, overnight_cumul, gap, gap <= 0 AS is_exception FROM gaps"""


def regional_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean cumulative returns and count the exceptions to overnight outperformance."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.compare_regions(inputs.return_rows(), inputs.places())


REGIONAL_COMPARISON_SQL = f"""{_WITH_GAPS}
SELECT region_name, count(*) AS ticker_count, avg(intraday_cumul) AS mean_intraday_cumul,
       avg(overnight_cumul) AS mean_overnight_cumul, count(*) FILTER (gap <= 0) AS exception_count
FROM gaps LEFT JOIN places USING (ticker) GROUP BY region_name"""


def top_divergence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten and bottom ten instruments by overnight minus intraday cumulative return."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.find_extreme_gaps(inputs.return_rows(), inputs.places())


TOP_DIVERGENCE_BY_REGION_SQL = f"""{_WITH_GAPS},
sides AS (SELECT *, unnest(['top', 'bottom']) AS side FROM gaps LEFT JOIN places USING (ticker) WHERE gap IS NOT NULL)
SELECT region_name, side, CAST(row_number() OVER ranking AS INT) AS place, ticker, gap
FROM sides WINDOW ranking AS (PARTITION BY region_name, side ORDER BY round(gap, 9) * if(side = 'top', -1, 1), ticker)
QUALIFY place <= 10"""


def reconcile_compounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile compounded intraday and overnight returns with the total price change.

    The two must match unless invalid prices were skipped.
    """
    return summaries.reconcile_returns(QueryInputs(spark, data_dir).bars())


RECONCILE_COMPOUNDING_SQL = f"""{WITH_STORED},
spans AS (
    SELECT ticker, arg_max(close_price, trade_date) / nullif(arg_min(close_price, trade_date), 0) AS price_change,
           count(*) FILTER (open_price <= 0 OR close_price <= 0) AS bad_bars
    FROM bars GROUP BY ticker)
SELECT ticker, intraday_cumul * overnight_cumul AS compounded, price_change, bad_bars,
       coalesce(abs(compounded - price_change) <= 1e-6 * compounded, false) AS reconciles
FROM finals JOIN spans USING (ticker)"""


def overnight_premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overnight share of each country's equity premium and return variance."""
    inputs = QueryInputs(spark, data_dir)
    return summaries.compute_premium_shares(inputs.usable_days(), inputs.instruments())


OVERNIGHT_PREMIUM_SHARE_SQL = f"""{WITH_STORED}
SELECT country, count(*) AS day_count, 252 * avg(ln(intraday)) AS intraday_premium,
       252 * avg(ln(overnight)) AS overnight_premium,
       CASE WHEN var_pop(ln(intraday)) + var_pop(ln(overnight)) > 1e-18
            THEN 1 - var_pop(ln(intraday)) / (var_pop(ln(intraday)) + var_pop(ln(overnight)))
       END AS night_share_of_variance,
       CASE WHEN intraday_premium + overnight_premium > 1e-9
            THEN overnight_premium / (intraday_premium + overnight_premium)
       END AS night_share_of_premium
FROM days JOIN countries USING (ticker) GROUP BY country"""


def returns_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overnight strategy with buy-and-hold at several transaction cost levels."""
    return summaries.compute_growth_after_costs(
        QueryInputs(spark, data_dir).usable_days()
    )


RETURNS_AFTER_COSTS_SQL = f"""{WITH_STORED},
totals AS (
    SELECT ticker, count(*) AS day_count, product(intraday) AS by_day, product(overnight) AS by_night,
           unnest([0, 1, 2, 5]) AS cost_bp
    FROM days GROUP BY ticker)
SELECT ticker, cost_bp, day_count, by_night * pow(1 - cost_bp / 10000, 2 * day_count) AS overnight_growth,
       by_day * pow(1 - cost_bp / 10000, 2 * day_count) AS intraday_growth,
       by_night * by_day * pow(1 - cost_bp / 10000, 2) AS hold_growth,
       round(overnight_growth - hold_growth, 9) > 0 AS overnight_beats_hold
FROM totals"""
