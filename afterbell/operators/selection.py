"""Exact order statistics for groups that are too large to sort in one task.

Each pass builds a histogram of the range containing the target value and keeps the bin that holds its
rank. Only per-bin aggregates are shuffled, and each pass narrows the range by a factor of thousands.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from afterbell.sources.scratch import checkpoint_iteration_state

NUM_BINS = 8192


def join_group_state(
    values: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join per-group state to values that will be aggregated by `keys`, allowing AQE to split skewed keys.

    By default, Spark skips skew join optimization if the next operator relies on the join's partitioning. An extra
    join key prevents that reuse, so the session does not need to force the optimization.
    """
    values, state_df = (
        df.withColumn("_key", F.hash(*keys)) for df in (values, state_df)
    )
    return values.join(state_df, [*keys, "_key"]).drop("_key")


def _narrow_search_range(
    values: DataFrame, keys: Sequence[str], state_df: DataFrame, bins: int
) -> DataFrame:
    """Bin the values between `low` and `high`, whose count is `inside`, and keep the bin holding the target rank."""
    value = col("value")
    low = col("low")
    high = col("high")
    below = col("below")
    # Use one bin per value when few remain. The maximum always gets its own bin, so every pass makes progress.
    value_bin = (
        when(col("inside") <= bins, value)
        .when(value == high, float(bins + 1))
        .otherwise(floor((value - low) / (high - low) * bins).cast("double"))
    )
    preceding_bins = (
        Window.partitionBy(*keys, "label")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_group_state(values, state_df, keys)
        .filter(value.between(low, high))
        .groupBy(
            *keys, "label", "size", "rank", "below", "sum_below", value_bin.alias("bin")
        )
        .agg(
            count("*").alias("inside"),
            F.sum(value).alias("sum_inside"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "below": below + zeroifnull(F.sum("inside").over(preceding_bins)),
                "sum_below": col("sum_below")
                + zeroifnull(F.sum("sum_inside").over(preceding_bins)),
            }
        )
        .filter(col("rank").between(below + 1, below + col("inside")))
    )


def compute_order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    rank_fns: Mapping[int, Callable[[Column], Column]],
    bins: int = NUM_BINS,
) -> DataFrame:
    """Find the `value` at the given ascending ranks within each group of `keys`.

    `rank_fns` maps each `label` to a function from the group's `size` to a 1-based `rank`. The result
    has those four columns plus `bottom_sum`, the sum of the `rank` smallest values. `values` is
    scanned once per pass, so it should be materialized. Keys and values must be non-null.
    """
    targets = (
        struct(lit(label).alias("label"), rank_fn(col("size")).alias("rank"))
        for label, rank_fn in rank_fns.items()
    )
    state_df = (
        values.groupBy(*keys)
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select("*", inline(array(*targets)))
        .withColumns(
            {"inside": col("size"), "below": lit(0).cast("long"), "sum_below": lit(0.0)}
        )
    )
    low, needs_another_pass = col("low"), True
    while needs_another_pass:
        state_df, needs_another_pass = checkpoint_iteration_state(
            state_df, (low < col("high")) & (col("inside") > bins)
        )
        state_df = _narrow_search_range(values, keys, state_df, bins)
    bottom_sum = col("sum_below") + (col("rank") - col("below")) * low
    return state_df.select(
        *keys,
        "label",
        "size",
        "rank",
        low.alias("value"),
        bottom_sum.alias("bottom_sum")
    )


def compute_exact_medians(
    values: DataFrame, keys: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Return each group's `size` and `median`, averaging the two middle values if the size is even."""
    middle_ranks = {
        0: lambda size: floor((size + 1) / 2),
        1: lambda size: floor(size / 2) + 1,
    }
    return (
        compute_order_statistics(values, keys, middle_ranks, bins)
        .groupBy(*keys, "size")
        .agg(avg("value").alias("median"))
    )
