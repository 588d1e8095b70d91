"""Risk metrics for intraday and overnight returns."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics import backtest, distributions, risk
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import TICKER_WINDOW, WITH_STORED, snap_to_zero_sql

_COMPONENT_WINDOW = "PARTITION BY ticker, component ORDER BY trade_date"


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth and volatility of both return components over each instrument's trailing 63 trading days."""
    return risk.rolling_returns(QueryInputs(spark, data_dir).usable_days())


ROLLING_RETURNS_SQL = f"""{WITH_STORED}
SELECT ticker, trade_date, product(intraday) OVER w AS intraday_growth, product(overnight) OVER w AS overnight_growth,
       stddev_samp(ln(intraday)) OVER w * sqrt(252) AS intraday_vol,
       stddev_samp(ln(overnight)) OVER w * sqrt(252) AS overnight_vol
FROM days WINDOW w AS ({TICKER_WINDOW} ROWS 62 PRECEDING) QUALIFY count(*) OVER w = 63"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility of both return components per day, with a decay factor of 0.94."""
    return risk.ewma_volatility(QueryInputs(spark, data_dir).usable_days())


EWMA_VOLATILITY_SQL = f"""{WITH_STORED.replace("WITH", "WITH RECURSIVE", 1)},
numbered AS MATERIALIZED (
    SELECT ticker, trade_date, row_number() OVER ({TICKER_WINDOW}) AS n, ln(intraday) ** 2 AS by_day,
           ln(overnight) ** 2 AS by_night
    FROM days),
smoothed AS (
    SELECT * FROM numbered WHERE n = 1
    UNION ALL
    SELECT new.ticker, new.trade_date, new.n, 0.94 * old.by_day + 0.06 * new.by_day,
           0.94 * old.by_night + 0.06 * new.by_night
    FROM smoothed old JOIN numbered new ON new.ticker = old.ticker AND new.n = old.n + 1)
SELECT ticker, trade_date, sqrt(252 * by_day) AS intraday_vol, sqrt(252 * by_night) AS overnight_vol FROM smoothed"""


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's annualized return, volatility and reward-to-risk ratio (intraday, overnight, total)."""
    return risk.compute_risk_profile(QueryInputs(spark, data_dir).usable_days())


RISK_PROFILE_SQL = f"""{WITH_STORED}
SELECT ticker, component, count(*) AS day_count, {snap_to_zero_sql("252 * avg(ln(ratio))", 1e-9)} AS annual_return,
       stddev_samp(ln(ratio)) * sqrt(252) AS annual_vol,
       CASE WHEN annual_vol >= 1e-9 THEN annual_return / annual_vol END AS reward_to_risk
FROM (FROM parts UNION ALL SELECT ticker, trade_date, 'total', intraday * overnight FROM days)
GROUP BY ticker, component HAVING count(*) >= 20"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown, trough date and final drawdown per instrument and return component."""
    return risk.compute_drawdowns(QueryInputs(spark, data_dir).usable_days())


MAX_DRAWDOWN_SQL = f"""{WITH_STORED},
levels AS (SELECT *, product(ratio) OVER ({_COMPONENT_WINDOW}) AS level FROM parts),
depths AS (SELECT *, level / greatest(1, max(level) OVER ({_COMPONENT_WINDOW})) AS depth FROM levels)
SELECT ticker, component, worst_depth, min(trade_date) FILTER (depth <= worst_depth + 1e-9) AS trough_date,
       arg_max(depth, trade_date) AS final_depth
FROM (SELECT *, min(depth) OVER (PARTITION BY ticker, component) AS worst_depth FROM depths) GROUP BY ALL"""


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winning and losing streaks per instrument and return component, and find the longest of each."""
    return risk.compute_streaks(QueryInputs(spark, data_dir).return_rows())


WINNING_STREAKS_SQL = f"""{WITH_STORED},
directed AS (SELECT *, if(ratio >= 1, 'up', 'down') AS direction FROM return_parts),
turns AS (SELECT *, direction IS DISTINCT FROM lag(direction) OVER ({_COMPONENT_WINDOW}) AS is_turn FROM directed),
streaks AS (
    SELECT ticker, component, direction, streak_no, count(*) AS longest_days, min(trade_date) AS start_date,
           max(trade_date) AS end_date
    FROM (SELECT *, count_if(is_turn) OVER ({_COMPONENT_WINDOW}) AS streak_no FROM turns) GROUP BY ALL)
SELECT ticker, component, direction, count(*) OVER (PARTITION BY ticker, component, direction) AS streak_count,
       longest_days, start_date, end_date
FROM streaks
QUALIFY row_number() OVER (PARTITION BY ticker, component, direction ORDER BY longest_days DESC, start_date) = 1"""


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value at risk and expected shortfall for the worst 1% and 5% per country and return component."""
    data = QueryInputs(spark, data_dir)
    return distributions.compute_tail_risk(data.usable_days(), data.instruments())


TAIL_RISK_SQL = f"""{WITH_STORED},
ranked AS (
    SELECT country, component, ratio, count(*) OVER (PARTITION BY country, component) AS day_count,
           row_number() OVER (PARTITION BY country, component ORDER BY ratio) AS place, unnest([1, 5]) AS tail_percent
    FROM parts JOIN countries USING (ticker))
SELECT country, component, tail_percent, day_count, max(ratio) AS cutoff_ratio, avg(ratio) AS shortfall_ratio
FROM ranked WHERE place <= (day_count * tail_percent + 99) // 100 GROUP BY ALL"""


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday and overnight return histograms per region, with counts and cumulative shares per bin."""
    data = QueryInputs(spark, data_dir)
    return distributions.compute_return_histogram(data.usable_days(), data.places())


RETURN_HISTOGRAM_SQL = f"""{WITH_STORED},
bins AS (
    SELECT region_name, component, CAST(greatest(-100, least(100, floor(ratio * 1000) - 1000)) AS INT) AS bin_no,
           count(*) AS day_count
    FROM parts LEFT JOIN places USING (ticker) GROUP BY ALL)
SELECT *, sum(day_count) OVER (PARTITION BY region_name, component ORDER BY bin_no)
          / sum(day_count) OVER (PARTITION BY region_name, component) AS cumulative_share
FROM bins"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of all instruments' ratios per year and component, within 0.02% rank error."""
    return distributions.estimate_yearly_quantiles(
        QueryInputs(spark, data_dir).usable_days()
    )


def backtest_overnight_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an overnight-only portfolio net of costs, selecting instruments monthly without look-ahead bias."""
    return backtest.overnight_portfolio(QueryInputs(spark, data_dir).bars())


BACKTEST_OVERNIGHT_PORTFOLIO_SQL = f"""{WITH_STORED},
nights AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS traded, overnight * 0.9998 AS net
    FROM ratios WHERE open_price > 0 AND previous_close > 0),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(trade_date)), max(trade_date), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM bars),
picks AS (
    SELECT ticker, month_start FROM months
    JOIN nights ON traded < month_start AND traded >= month_start - INTERVAL 1 YEAR
    GROUP BY ALL HAVING count(*) >= 60 AND round(avg(ln(net)), 9) > 0),
stakes AS (
    SELECT picks.*, coalesce(product(net), 1) AS stake
    FROM picks LEFT JOIN nights ON nights.ticker = picks.ticker AND traded = month_start GROUP BY ALL),
held AS (
    SELECT months.month_start, count(stake) AS pick_count, count(stake) - count(earlier.ticker) AS entry_count,
           coalesce(avg(stake), 1) AS growth
    FROM months LEFT JOIN stakes ON stakes.month_start = months.month_start
    LEFT JOIN picks earlier
        ON earlier.ticker = stakes.ticker AND earlier.month_start = stakes.month_start - INTERVAL 1 MONTH
    GROUP BY ALL)
SELECT *, greatest(1, max(capital) OVER (ORDER BY month_start)) AS peak_capital
FROM (SELECT *, product(growth) OVER (ORDER BY month_start) AS capital FROM held)"""
