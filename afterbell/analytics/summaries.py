"""Summary comparisons of overnight and intraday returns by instrument and region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    row_number,
    try_divide,
    var_pop,
    when,
)

from afterbell.functions.ratios import compound, gain_flag
from afterbell.functions.stats import exceeds, zero_if_below
from afterbell.operators import returns
from afterbell.operators.instruments import with_country, with_instrument, with_region
from afterbell.schemas import COMPONENTS, TRADING_DAYS_PER_YEAR

CUMULATIVE_COLUMNS = tuple(f"{component}_cumul" for component in COMPONENTS)
COSTS_BP = (0, 1, 2, 5)


def average_returns(
    returns_df: DataFrame, by: Sequence[str] = returns.TICKER_KEY
) -> DataFrame:
    """Compute the arithmetic mean of the intraday and overnight ratios per group."""
    return returns_df.groupBy(*by).agg(
        count("*").alias("day_count"), *returns.mean_ratios()
    )


def compute_gain_shares(
    returns_df: DataFrame, by: Sequence[str] = returns.TICKER_KEY
) -> DataFrame:
    """Compute the fraction of days on which the intraday return, the overnight return, and both were non-negative."""
    intraday_gain = gain_flag("intraday")
    overnight_gain = gain_flag("overnight")
    return returns_df.groupBy(*by).agg(
        count("*").alias("day_count"),
        avg(intraday_gain).alias("intraday_share"),
        avg(overnight_gain).alias("overnight_share"),
        avg(intraday_gain * overnight_gain).alias("both_share"),
    )


def compute_period_totals(returns_df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's final cumulative intraday and overnight returns, with its name and country."""
    enriched_df = with_instrument(
        returns.get_final_cumulative_returns(returns_df), instruments
    )
    return enriched_df.select(
        "ticker",
        "short_name",
        "country",
        "first_date",
        "last_date",
        *CUMULATIVE_COLUMNS,
    )


def divergence(returns_df: DataFrame) -> DataFrame:
    """Compute `gap`, the cumulative overnight minus intraday return, and flag non-positive gaps as exceptions."""
    gap = zero_if_below(col("overnight_cumul") - col("intraday_cumul"), 1e-9)
    return returns.get_final_cumulative_returns(returns_df).select(
        "ticker",
        *CUMULATIVE_COLUMNS,
        gap.alias("gap"),
        (gap <= 0).alias("is_exception"),
    )


def compare_regions(returns_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean of final cumulative returns and the exception count per region."""
    return (
        with_region(divergence(returns_df), regions_df)
        .groupBy("region_name")
        .agg(
            count("*").alias("ticker_count"),
            *(avg(name).alias(f"mean_{name}") for name in CUMULATIVE_COLUMNS),
            count_if("is_exception").alias("exception_count"),
        )
    )


def find_extreme_gaps(
    returns_df: DataFrame, regions_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each region's largest ('top') and smallest ('bottom') gaps. Tasks apply `top_n` before the shuffle."""
    gaps_df = with_region(
        divergence(returns_df).filter(col("gap").isNotNull()), regions_df
    )
    exploded_df = gaps_df.withColumn("side", explode(lit(["top", "bottom"])))
    rounded_gap = F.round("gap", 9)
    rank_window = Window.partitionBy("region_name", "side").orderBy(
        when(col("side") == "top", -rounded_gap).otherwise(rounded_gap), "ticker"
    )
    ranked_df = exploded_df.select(
        "region_name",
        "side",
        row_number().over(rank_window).alias("place"),
        "ticker",
        "gap",
    )
    return ranked_df.filter(col("place") <= top_n)


def reconcile_returns(bars_df: DataFrame) -> DataFrame:
    """Check that the product of the two compounded components matches the ratio of last close to first close."""
    included_intraday = when(returns.is_return_row(), col("intraday"))
    compounded = col("compounded")
    price_change = col("price_change")
    return (
        returns.compute_daily_ratios(bars_df)
        .groupBy("ticker")
        .agg(
            (compound(included_intraday) * compound("overnight")).alias("compounded"),
            try_divide(
                max_by("close_price", "trade_date"), min_by("close_price", "trade_date")
            ).alias("price_change"),
            count_if(least("open_price", "close_price") <= 0).alias("bad_bars"),
            bool_or(returns.is_return_row()).alias("has_returns"),
        )
        .filter("has_returns")
        .drop("has_returns")
        .withColumn(
            "reconciles",
            coalesce(F.abs(compounded - price_change) <= 1e-6 * compounded, lit(False)),
        )
    )


def compute_premium_shares(daily_df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each country's annualised log return per component and the overnight share of return and variance.

    The share of return is null unless the total return is positive.
    """
    intraday_premium, overnight_premium = (
        col(f"{component}_premium") for component in COMPONENTS
    )
    intraday_var, overnight_var = (
        var_pop(f"log_{component}") for component in COMPONENTS
    )
    return (
        with_country(daily_df, instruments)
        .groupBy("country")
        .agg(
            count("*").alias("day_count"),
            *(
                (TRADING_DAYS_PER_YEAR * avg(f"log_{component}")).alias(
                    f"{component}_premium"
                )
                for component in COMPONENTS
            ),
            when(
                intraday_var + overnight_var > 1e-18,
                overnight_var / (intraday_var + overnight_var),
            ).alias("night_share_of_variance"),
        )
        .withColumn(
            "night_share_of_premium",
            when(
                intraday_premium + overnight_premium > 1e-9,
                overnight_premium / (intraday_premium + overnight_premium),
            ),
        )
    )


def compute_growth_after_costs(
    daily_df: DataFrame, costs_bp: Sequence[int] = COSTS_BP
) -> DataFrame:
    """Compute growth net of transaction costs for the overnight-only, intraday-only and buy-and-hold strategies.

    The first two pay for one round trip per day; buy-and-hold pays for one in total.
    """
    totals_df = daily_df.groupBy("ticker").agg(
        count("*").alias("day_count"),
        *(F.sum(f"log_{component}").alias(component) for component in COMPONENTS),
    )
    round_trip_log_cost = 2 * log1p(-col("cost_bp") / 10_000)
    total_log_cost = col("day_count") * round_trip_log_cost
    return (
        totals_df.withColumn("cost_bp", explode(lit(list(costs_bp))))
        .select(
            "ticker",
            "cost_bp",
            "day_count",
            exp(col("overnight") + total_log_cost).alias("overnight_growth"),
            exp(col("intraday") + total_log_cost).alias("intraday_growth"),
            exp(col("overnight") + col("intraday") + round_trip_log_cost).alias(
                "hold_growth"
            ),
        )
        .withColumn(
            "overnight_beats_hold", exceeds(col("overnight_growth"), col("hold_growth"))
        )
    )
