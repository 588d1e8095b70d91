"""Overnight and intraday returns over time: monthly, yearly and as cumulative curves per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    grouping,
    grouping_id,
    lag,
    row_number,
    trunc,
    when,
    year,
)

from afterbell.functions.ratios import compound
from afterbell.functions.stats import exceeds
from afterbell.operators import returns
from afterbell.operators.instruments import with_country, with_region
from afterbell.operators.ordered import with_sequence_columns
from afterbell.schemas import COMPONENTS

GROWTH_COLUMNS = tuple(f"{component}_growth" for component in COMPONENTS)
NUM_QUINTILES = 5


def compute_monthly_growth(return_rows: DataFrame) -> DataFrame:
    """Compound both return components per ticker and calendar month."""
    return return_rows.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("day_count"),
        F.max("trade_date").alias("as_of_date"),
        *(compound(component).alias(f"{component}_growth") for component in COMPONENTS),
    )


def monthly_returns(daily_returns: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date growth per ticker."""
    ytd_window = Window.partitionBy("ticker", year("month_start")).orderBy(
        "month_start"
    )
    ytd_columns = {
        f"{component}_ytd": compound(f"{component}_growth", ytd_window)
        for component in COMPONENTS
    }
    return (
        compute_monthly_growth(daily_returns)
        .drop("as_of_date")
        .withColumns(ytd_columns)
    )


def compute_month_end_curves(return_rows: DataFrame) -> DataFrame:
    """Compute cumulative growth per ticker and component as of the last return row of each month."""
    running_window = Window.partitionBy("ticker").orderBy("month_start")
    curves = compute_monthly_growth(return_rows).withColumns(
        {
            component: compound(f"{component}_growth", running_window)
            for component in COMPONENTS
        }
    )
    return returns.stack_components(
        curves,
        ["ticker", "month_start", "as_of_date"],
        lambda component: [col(component).alias("cumulative")],
    )


def compute_momentum_quintiles(daily_returns: DataFrame) -> DataFrame:
    """Compute mean monthly growth per quintile, ranking tickers by the previous month's overnight growth.

    Each month contains every ticker, so ranking uses a distributed sort.
    """
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    signal = when(
        is_consecutive, F.round(lag("overnight_growth").over(month_window), 9)
    )
    candidates = (
        compute_monthly_growth(daily_returns)
        .select("ticker", "month_start", *GROWTH_COLUMNS, signal.alias("signal"))
        .dropna()
    )
    quintile = expr(f"int({NUM_QUINTILES} * (position - 1) div group_size) + 1")
    return (
        with_sequence_columns(candidates, ["month_start"], ["signal", "ticker"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("ticker_count"),
            *(avg(name).alias(f"mean_{name}") for name in GROWTH_COLUMNS),
        )
    )


def compute_yearly_persistence(
    daily_returns: DataFrame, ticker_regions: DataFrame
) -> DataFrame:
    """Count tickers whose overnight growth beat intraday per region and year, and repeats from the prior year."""
    year_window = Window.partitionBy("ticker").orderBy("trade_year")
    is_prior_winner = (
        lag("trade_year").over(year_window) == col("trade_year") - 1
    ) & lag("won").over(year_window)
    yearly = (
        daily_returns.groupBy("ticker", year("trade_date").alias("trade_year"))
        .agg(exceeds(compound("overnight"), compound("intraday")).alias("won"))
        .withColumn("won_before", is_prior_winner)
    )
    return (
        with_region(yearly, ticker_regions)
        .groupBy("region_name", "trade_year")
        .agg(
            count("*").alias("ticker_count"),
            count_if("won").alias("winner_count"),
            count_if("won_before").alias("prior_winner_count"),
            count_if(col("won_before") & col("won")).alias("repeat_winner_count"),
        )
    )


def compute_country_curves(
    daily_returns: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute an equal-weight, daily rebalanced curve per country. Each window partition has one row per date."""
    daily_means = (
        with_country(daily_returns, instruments)
        .groupBy("country", "trade_date")
        .agg(count("*").alias("ticker_count"), *returns.mean_ratios())
    )
    running_window = returns.cumulative_window(["country"])
    return daily_means.withColumns(
        {
            f"{component}_cumul": compound(f"mean_{component}", running_window)
            for component in COMPONENTS
        }
    )


def build_market_cube(daily_returns: DataFrame, ticker_regions: DataFrame) -> DataFrame:
    """Build a cube of mean ratios over region, market class and year.

    The input is pre-aggregated to one row per ticker and year. The all-year totals count each ticker
    only in its first year, which gives distinct ticker counts without a distinct aggregate.
    """
    yearly = (
        daily_returns.groupBy("ticker", year("trade_date").alias("trade_year"))
        .agg(
            count("*").alias("days"),
            *(F.sum(component).alias(component) for component in COMPONENTS),
        )
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("ticker").orderBy("trade_year")) == 1,
        )
    )
    dimensions = ("region_name", "market_class", "trade_year")
    ticker_count = when(grouping("trade_year") == 1, count_if("is_first")).otherwise(
        count("*")
    )
    cube = (
        with_region(yearly, ticker_regions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            ticker_count.alias("ticker_count"),
            F.sum("days").alias("day_count"),
            *(
                (F.sum(component) / F.sum("days")).alias(f"mean_{component}")
                for component in COMPONENTS
            ),
        )
    )
    return cube.select("grouping_level", *cube.drop("grouping_level").columns)
