"""Distributions of daily ratios across instruments, computed without loading a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    year,
)

from afterbell.functions.stats import clip
from afterbell.operators import returns
from afterbell.operators.instruments import with_country, with_region
from afterbell.operators.selection import compute_order_statistics
from afterbell.sources.scratch import snapshot

BINS_PER_UNIT = 1000
MAX_BIN_INDEX = 100
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The quantile sketch's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000
TAIL_PERCENTILES = (1, 5)
COUNTRY_GROUP_KEYS = ("country", "component")


def compute_return_histogram(
    daily_returns: DataFrame, ticker_regions: DataFrame
) -> DataFrame:
    """Count returns per region and component in 0.1% bins. The tails are clipped into the outermost bins."""

    def assign_bin(component: str) -> list[Column]:
        scaled = clip(
            col(component) * BINS_PER_UNIT,
            BINS_PER_UNIT - MAX_BIN_INDEX,
            BINS_PER_UNIT + MAX_BIN_INDEX,
        )
        return [(floor(scaled) - BINS_PER_UNIT).cast("int").alias("bin_no")]

    group_window = Window.partitionBy("region_name", "component")
    return (
        returns.stack_components(
            with_region(daily_returns, ticker_regions), ["region_name"], assign_bin
        )
        .groupBy("region_name", "component", "bin_no")
        .agg(count("*").alias("day_count"))
        .withColumn(
            "cumulative_share",
            F.sum("day_count").over(group_window.orderBy("bin_no"))
            / F.sum("day_count").over(group_window),
        )
    )


def estimate_yearly_quantiles(
    daily_returns: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles per year and component using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = returns.aggregate_components(
        daily_returns.withColumn("trade_year", year("trade_date")),
        ["trade_year"],
        lambda component: [
            count("*").alias("day_count"),
            percentile_approx(component, fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        ],
    )
    return yearly_quantiles.select(
        "*", posexplode("estimates").alias("slot", "estimate")
    ).select(
        "trade_year",
        "component",
        get(lit(list(percentiles)), col("slot")).alias("percent_point"),
        "day_count",
        "estimate",
    )


def materialize_country_values(
    daily_returns: DataFrame, instruments: DataFrame, prefix: str = ""
) -> DataFrame:
    """Materialize the `<prefix><component>` columns for multi-pass algorithms and unpivot them into `value`."""
    materialized = snapshot(
        with_country(daily_returns, instruments).select(
            "country", f"{prefix}intraday", f"{prefix}overnight"
        )
    )
    return returns.stack_components(
        materialized,
        ["country"],
        lambda component: [col(prefix + component).alias("value")],
    )


def compute_tail_risk(
    daily_returns: DataFrame,
    instruments: DataFrame,
    tail_percents: Sequence[int] = TAIL_PERCENTILES,
) -> DataFrame:
    """Compute historical value at risk and expected shortfall, as ratios, per country and component."""
    rank_fns = {
        percent: lambda size, percent=percent: ceil(size * percent / 100)
        for percent in tail_percents
    }
    return compute_order_statistics(
        materialize_country_values(daily_returns, instruments),
        COUNTRY_GROUP_KEYS,
        rank_fns,
    ).select(
        *COUNTRY_GROUP_KEYS,
        col("label").alias("tail_percent"),
        col("size").alias("day_count"),
        col("value").alias("cutoff_ratio"),
        least(col("bottom_sum") / col("rank"), "value").alias("shortfall_ratio"),
    )
