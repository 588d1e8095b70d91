"""Queries on the statistical significance of the overnight effect and on correlations between returns."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics import relations
from afterbell.queries.inputs import BENCHMARK, QueryInputs
from afterbell.queries.shared_sql import (
    TICKER_WINDOW,
    WITH_STORED,
    correlation_sql,
    snap_to_zero_sql,
)

_WITH_ADVANTAGES = f"""{WITH_STORED},
advantages AS (SELECT ticker, trade_date, ln(overnight) - ln(intraday) AS d FROM days)"""


def divergence_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test of overnight versus intraday log returns per instrument, at the 5% significance level."""
    return relations.compute_paired_t_test(QueryInputs(spark, data_dir).usable_days())


DIVERGENCE_SIGNIFICANCE_SQL = f"""{_WITH_ADVANTAGES}
SELECT ticker, count(*) AS day_count, {snap_to_zero_sql("avg(d)", 1e-12)} AS mean_difference,
       stddev_samp(d) / sqrt(count(*)) AS std_error,
       CASE WHEN std_error >= 1e-12 THEN mean_difference / std_error END AS t_stat,
       CASE WHEN t_stat >= 1.96 THEN 'overnight' WHEN t_stat <= -1.96 THEN 'intraday' ELSE 'unclear' END AS verdict
FROM advantages GROUP BY ticker HAVING count(*) >= 20"""


def divergence_break_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each instrument's overnight-intraday spread, with means before and after."""
    return relations.detect_change_points(QueryInputs(spark, data_dir).usable_days())


DIVERGENCE_BREAK_DATE_SQL = f"""{_WITH_ADVANTAGES},
splits AS (
    SELECT ticker, trade_date, count(*) OVER (PARTITION BY ticker) AS n, row_number() OVER ({TICKER_WINDOW}) - 1 AS k,
           avg(d) OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS early,
           avg(d) OVER ({TICKER_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS late
    FROM advantages),
strongest AS (
    SELECT *, abs(early - late) * sqrt(k * (n - k) / n) AS score FROM splits WHERE n >= 60 AND k BETWEEN 20 AND n - 20
    QUALIFY score >= max(score) OVER (PARTITION BY ticker) - 1e-12)
SELECT ticker, n AS day_count, trade_date AS break_date, {snap_to_zero_sql("early", 1e-12)} AS mean_before,
       {snap_to_zero_sql("late", 1e-12)} AS mean_after, {snap_to_zero_sql("score", 1e-12)} AS strength
FROM strongest QUALIFY row_number() OVER ({TICKER_WINDOW}) = 1"""


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute beta and annualized alpha against the benchmark per instrument and return component."""
    return relations.compute_benchmark_betas(
        QueryInputs(spark, data_dir).usable_days(), benchmark
    )


BENCHMARK_BETA_SQL = f"""{WITH_STORED},
market AS (SELECT trade_date, component, ln(ratio) AS x FROM parts WHERE ticker = '{BENCHMARK}')
SELECT ticker, component, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(ln(ratio), x) END AS beta,
       CASE WHEN min(x) < max(x) THEN 252 * regr_intercept(ln(ratio), x) END AS annual_alpha
FROM parts JOIN market USING (trade_date, component) WHERE ticker <> '{BENCHMARK}'
GROUP BY ticker, component HAVING count(*) >= 20"""


def overnight_spillover(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Regress each country's overnight returns on the benchmark's previous intraday return."""
    data = QueryInputs(spark, data_dir)
    return relations.compute_spillover(
        data.usable_days(), data.instruments(), benchmark
    )


OVERNIGHT_SPILLOVER_SQL = f"""{WITH_STORED},
market AS (SELECT trade_date AS known_on, ln(intraday) AS x FROM days WHERE ticker = '{BENCHMARK}')
SELECT country, count(*) AS pair_count, CASE WHEN min(x) < max(x) THEN regr_slope(ln(overnight), x) END AS slope,
       {correlation_sql("x", "ln(overnight)")} AS correlation
FROM days ASOF JOIN market ON trade_date > known_on JOIN countries USING (ticker)
WHERE ticker <> '{BENCHMARK}' AND trade_date - known_on <= 7 GROUP BY country HAVING count(*) >= 20"""


def return_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each instrument's consecutive overnight and intraday returns to measure reversal."""
    return relations.compute_reversal_correlations(QueryInputs(spark, data_dir).bars())


RETURN_REVERSAL_SQL = f"""{WITH_STORED},
pairs AS (
    SELECT one.ticker, ln(one.overnight) AS night, ln(one.intraday) AS session, ln(two.overnight) AS next_night
    FROM days one JOIN days two ON two.ticker = one.ticker AND two.previous_date = one.trade_date)
SELECT ticker, count(*) AS pair_count, {correlation_sql("night", "session")} AS night_to_day,
       {correlation_sql("session", "next_night")} AS day_to_night,
       {correlation_sql("night", "next_night")} AS night_to_night
FROM pairs GROUP BY ticker HAVING count(*) >= 20"""


def country_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday and overnight return correlations for each pair of countries."""
    data = QueryInputs(spark, data_dir)
    return relations.compute_country_correlations(
        data.usable_days(), data.instruments()
    )


COUNTRY_CORRELATIONS_SQL = f"""{WITH_STORED},
daily AS (
    SELECT country, trade_date, avg(ln(intraday)) AS by_day, avg(ln(overnight)) AS by_night
    FROM days JOIN countries USING (ticker) GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS date_count,
       {correlation_sql("a.by_day", "b.by_day")} AS intraday_correlation,
       {correlation_sql("a.by_night", "b.by_night")} AS overnight_correlation
FROM daily a JOIN daily b ON a.trade_date = b.trade_date AND a.country < b.country
GROUP BY a.country, b.country HAVING count(*) >= 20"""
