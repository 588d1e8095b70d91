"""Queries for model fitting, robust estimation and instrument similarity search."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.models import (
    clusters,
    factors,
    lookalikes,
    prediction,
    regimes,
    robust,
    variance,
)
from afterbell.queries.inputs import TEST_FROM_YEAR, QueryInputs
from afterbell.queries.shared_sql import TICKER_WINDOW, WITH_STORED


def bootstrap_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's mean overnight advantage with a 95% bootstrap confidence interval."""
    data = QueryInputs(spark, data_dir)
    return robust.compute_bootstrap_intervals(data.usable_days(), data.places())


def robust_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier-robust mean intraday and overnight ratios for each country."""
    data = QueryInputs(spark, data_dir)
    return robust.estimate_robust_ratios(data.usable_days(), data.instruments())


def similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five approximate nearest neighbours by monthly overnight returns."""
    return lookalikes.find_similar_tickers(QueryInputs(spark, data_dir).usable_days())


def ticker_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the overnight advantage into ticker and date fixed effects, to make unequal histories comparable."""
    return factors.fit_two_way_effects(QueryInputs(spark, data_dir).usable_days())


def common_overnight_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's loading on the first principal component of overnight returns."""
    return factors.compute_overnight_loadings(
        QueryInputs(spark, data_dir).usable_days()
    )


def predict_overnight_direction(
    spark: SparkSession, data_dir: str, test_from_year: int = TEST_FROM_YEAR
) -> DataFrame:
    """Predict the out-of-sample probability that an instrument opens flat or higher, using logistic regression."""
    return prediction.predict_direction(
        QueryInputs(spark, data_dir).usable_days(), test_from_year
    )


def intraday_regression(
    spark: SparkSession, data_dir: str, test_from_year: int = TEST_FROM_YEAR
) -> DataFrame:
    """Regress intraday returns on overnight and lagged intraday returns per region, reporting out-of-sample RMSE."""
    data = QueryInputs(spark, data_dir)
    daily_returns = data.usable_days()
    ticker_regions = data.places()
    return prediction.fit_intraday_regressions(
        daily_returns, ticker_regions, test_from_year
    )


INTRADAY_REGRESSION_SQL = f"""{WITH_STORED},
examples AS (
    SELECT region_name, year(trade_date) >= {TEST_FROM_YEAR} AS is_test, ln(intraday) AS y, ln(overnight) AS x,
           lag(ln(intraday)) OVER ({TICKER_WINDOW}) AS z
    FROM days LEFT JOIN places USING (ticker) QUALIFY z IS NOT NULL),
fits AS (
    SELECT region_name, count(*) AS train_count, var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2 AS determinant,
           (var_pop(z) * covar_pop(x, y) - covar_pop(x, z) * covar_pop(z, y)) / determinant AS night_slope,
           (var_pop(x) * covar_pop(z, y) - covar_pop(x, z) * covar_pop(x, y)) / determinant AS day_slope,
           avg(y) - night_slope * avg(x) - day_slope * avg(z) AS intercept
    FROM examples WHERE NOT is_test GROUP BY region_name
    HAVING count(*) >= 100 AND min(x) < max(x) AND min(z) < max(z) AND abs(corr(x, z)) < 1 - 5e-13)
SELECT fits.region_name, train_count, count(y) AS test_count, intercept, night_slope, day_slope,
       sqrt(avg((y - intercept - night_slope * x - day_slope * z) ** 2)) AS test_rmse
FROM fits LEFT JOIN examples ON is_test AND examples.region_name IS NOT DISTINCT FROM fits.region_name GROUP BY ALL"""


def cluster_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into four clusters by the mean and volatility of their intraday and overnight returns."""
    return clusters.cluster_tickers(QueryInputs(spark, data_dir).usable_days())


def forecast_overnight_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH parameters for each instrument and forecast its overnight variance one step ahead."""
    return variance.forecast_variance(QueryInputs(spark, data_dir).usable_days())


def _load_daily_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = QueryInputs(spark, data_dir)
    return regimes.detect_daily_regimes(data.usable_days(), data.instruments())


def learn_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's calm and stressed regimes and report the volatility and overnight advantage of each."""
    return regimes.compare_regimes(_load_daily_regimes(spark, data_dir))


def market_regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and contiguous calm or stressed period, with that period's return statistics."""
    return regimes.summarise_regime_spells(_load_daily_regimes(spark, data_dir))
