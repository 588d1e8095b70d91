"""Queries that detect dividends, splits and ticker changes, and adjust returns for them."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.analytics import corporate_actions
from afterbell.models.lookalikes import group_linked_tickers
from afterbell.plans import publishing
from afterbell.queries.inputs import QueryInputs
from afterbell.queries.shared_sql import (
    TICKER_WINDOW,
    VALUE_COLUMNS,
    WITH_STORED,
    returns_sql,
)


def ex_dividend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dividends implied by the adjusted close, with the overnight ratio on each ex-dividend date."""
    return corporate_actions.find_ex_dividend_days(
        QueryInputs(spark, data_dir).bars(also=["adj_close"])
    )


EX_DIVIDEND_DAYS_SQL = f"""{WITH_STORED}
SELECT ticker, trade_date, 1 - lag(factor) OVER ({TICKER_WINDOW}) / factor AS implied_yield,
       implied_yield * previous_close AS implied_dividend, overnight
FROM (SELECT *, CASE WHEN adj_close > 0 AND close_price > 0 THEN adj_close / close_price END AS factor FROM ratios)
QUALIFY round(implied_yield, 9) >= 0.002"""


def dividend_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and dividend-adjusted cumulative overnight returns, since dividends lower the opening price."""
    return corporate_actions.compute_dividend_effect(
        QueryInputs(spark, data_dir).bars(also=["adj_close"])
    )


DIVIDEND_ADJUSTED_RETURNS_SQL = f"""{WITH_STORED}
SELECT ticker, count(*) AS day_count, product(overnight) AS raw_overnight_cumul,
       product(open_price * adj_close / close_price / previous_adjusted) AS adjusted_overnight_cumul,
       adjusted_overnight_cumul / raw_overnight_cumul AS dividend_factor
FROM (SELECT *, lag(adj_close) OVER ({TICKER_WINDOW}) AS previous_adjusted FROM ratios)
WHERE open_price > 0 AND close_price > 0 AND adj_close > 0 AND previous_close > 0 AND previous_adjusted > 0
GROUP BY ticker"""


def unadjusted_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unadjusted splits: persistent overnight price jumps that match a common split ratio."""
    return corporate_actions.find_unadjusted_splits(QueryInputs(spark, data_dir).bars())


_SPLIT_FACTOR_VALUES = ", ".join(
    f"({factor}e0, {margin}::DOUBLE)"
    for factor, margin in corporate_actions.compute_split_factor_margins().items()
)
_SPLIT_CTES = f"""
jumps AS (
    SELECT *, CASE WHEN overnight > 0 THEN abs(ln(overnight)) END AS size,
           list(close_price) OVER ({TICKER_WINDOW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS closes_before,
           list(close_price) OVER ({TICKER_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS closes_after
    FROM ratios),
tolerances AS (
    SELECT ticker, greatest(0.02, 6 * avg(size) FILTER (size < 0.2)) AS tolerance FROM jumps GROUP BY ticker),
splits AS (
    SELECT ticker, trade_date, if(overnight < 1, factor, 1 / factor) AS new_shares, overnight
    FROM jumps JOIN tolerances USING (ticker)
    JOIN (VALUES {_SPLIT_FACTOR_VALUES}) factors(factor, margin) ON abs(size - ln(factor)) <= least(tolerance, margin)
    WHERE trade_date - previous_date <= 7
      AND len([price FOR price IN closes_before IF price / previous_close BETWEEN exp(-0.2) AND exp(0.2)]) >= 4
      AND len([price FOR price IN closes_after IF price / open_price BETWEEN exp(-0.2) AND exp(0.2)]) >= 4)"""
_WITH_SPLITS = f"{WITH_STORED}, {_SPLIT_CTES}"
UNADJUSTED_SPLITS_SQL = (
    f"{_WITH_SPLITS} SELECT *, overnight * new_shares AS adjusted_overnight FROM splits"
)


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted cumulative overnight returns, flagging where that flips the comparison with intraday."""
    return corporate_actions.compute_split_effect(QueryInputs(spark, data_dir).bars())


SPLIT_ADJUSTED_RETURNS_SQL = f"""{_WITH_SPLITS}
SELECT ticker, count(new_shares) AS split_count, intraday_cumul, overnight_cumul AS raw_overnight_cumul,
       overnight_cumul * coalesce(product(new_shares), 1) AS adjusted_overnight_cumul,
       (overnight_cumul - intraday_cumul >= 1e-9) <> (adjusted_overnight_cumul - intraday_cumul >= 1e-9)
           AS changes_winner
FROM finals LEFT JOIN splits USING (ticker) GROUP BY ticker, intraday_cumul, overnight_cumul"""


def link_renamed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ticker aliases by their identical bars, so that each instrument can be counted once."""
    return group_linked_tickers(QueryInputs(spark, data_dir).table("daily_bars"))


LINK_RENAMED_TICKERS_SQL = """
WITH RECURSIVE ranged AS (SELECT DISTINCT * FROM daily_bars WHERE high_price > low_price),
links AS (
    SELECT a.ticker, b.ticker AS other
    FROM ranged a JOIN ranged b USING (trade_date, open_price, high_price, low_price, close_price)
    GROUP BY ALL HAVING count(*) >= 10),
reached AS (
    SELECT ticker, ticker AS member FROM daily_bars
    UNION SELECT reached.ticker, other FROM reached JOIN links ON links.ticker = member)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker"""


def spliced_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's cumulative intraday and overnight returns across all of its ticker aliases."""
    return corporate_actions.compute_spliced_totals(
        QueryInputs(spark, data_dir).bars(), link_renamed_tickers(spark, data_dir)
    )


_SPLICED_BARS = f"""
SELECT group_ticker AS ticker, trade_date, daily_bars.ticker AS source_ticker, {VALUE_COLUMNS}
FROM daily_bars JOIN ({LINK_RENAMED_TICKERS_SQL}) USING (ticker)
QUALIFY row_number() OVER (PARTITION BY group_ticker, trade_date ORDER BY daily_bars.ticker) = 1"""
SPLICED_CUMULATIVE_RETURNS_SQL = f"""
WITH {returns_sql(_SPLICED_BARS)} SELECT ticker AS group_ticker, * EXCLUDE (ticker) FROM finals"""


def publish_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one continuous price history per instrument, back-adjusted for splits and dividends."""
    data = QueryInputs(spark, data_dir)
    return publishing.publish_adjusted_history(
        data.warehouse_for("daily_bars"), data.table("daily_bars")
    )


PUBLISH_ADJUSTED_BARS_SQL = f"""
WITH {returns_sql(f"SELECT * FROM ({_SPLICED_BARS}) WHERE least(open_price, close_price, adj_close) > 0")}, {_SPLIT_CTES},
factored AS (
    SELECT *, adj_close / close_price AS dividend_factor,
           coalesce(1 / product(new_shares) OVER ({TICKER_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
               AS split_factor,
           split_factor * dividend_factor AS factor
    FROM bars LEFT JOIN splits USING (ticker, trade_date))
SELECT ticker AS group_ticker, trade_date, source_ticker, open_price * factor AS open_price,
       high_price * factor AS high_price, low_price * factor AS low_price, close_price * factor AS close_price,
       volume / split_factor AS volume, split_factor, dividend_factor
FROM factored"""
