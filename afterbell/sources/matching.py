"""Joins and deduplication on composite keys, such as ticker and date, where only the first column is bucketed.

Spark avoids a join shuffle only if the buckets hash the full join key, whereas a window can use bucketing on a subset
of its key. Both sides are therefore repartitioned by the first key column, which is a no-op for a side already
bucketed that way, and rows are matched with a window over their union.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    struct,
)

# Skew threshold. A series above it has more rows than there are calendar days, so most of them are duplicates.
CROWD_ROWS = 100_000


def deduplicate_in_buckets(
    df: DataFrame,
    series: str,
    buckets: int,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `deduplicate` and repartition into `buckets` by `series`, using one shuffle for both.

    `deduplicate` must drop duplicates within a series, keep all columns, and be safe to reapply to a subset of its
    output. Skewed series are deduplicated separately first, so that no bucket receives all their duplicates. Finding
    them takes one scan of the `series` column and collects at most one key per `CROWD_ROWS` rows.
    """
    if not buckets:
        return deduplicate(df)
    if (
        skewed_series := df.groupBy(series)
        .count()
        .filter(col("count") > CROWD_ROWS)
        .collect()
    ):
        is_skewed = isnull(series) | col(series).isin(
            [name for name, _ in skewed_series if name is not None]
        )
        df = df.filter(~is_skewed).unionByName(deduplicate(df.filter(is_skewed)))
    return deduplicate(df.repartition(buckets, series))


def _union_and_aggregate_by_key(
    dfs: Sequence[DataFrame], key: Sequence[str], buckets: int, agg_expr: Column
) -> DataFrame:
    """Union `dfs` and add a `_match` column with `agg_expr` evaluated over all rows with the same key."""
    # A union preserves partitioning only if its inputs name the column identically, including the table qualifier.
    # Aliasing the column removes the qualifier.
    bucketed_dfs = (
        df.withColumnRenamed(key[0], "_series").repartition(buckets, "_series")
        for df in dfs
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), bucketed_dfs
    )
    matched_df = union_df.withColumn(
        "_match", agg_expr.over(Window.partitionBy("_series", *key[1:]))
    )
    return matched_df.withColumnRenamed("_series", key[0])


def bucketed_left_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], buckets: int = 0
) -> DataFrame:
    """Left join on `key`, which must be unique in `right_df`. A side already stored in `buckets` is not shuffled."""
    if not buckets:
        return left_df.join(right_df, list(key), "left")
    lookup_df = right_df.dropna(subset=list(key)).select(
        *key, struct(*right_df.drop(*key).columns).alias("_answer")
    )
    matched_df = _union_and_aggregate_by_key(
        [left_df, lookup_df], key, buckets, first("_answer", ignorenulls=True)
    )
    return matched_df.filter(isnull("_answer")).select(
        *key, *left_df.drop(*key).columns, "_match.*"
    )


def bucketed_full_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], buckets: int = 0
) -> DataFrame:
    """Full outer join on `key`, which must be unique and non-null on both sides.

    A side already stored in `buckets` is not shuffled.
    """
    if not buckets:
        return left_df.join(right_df, list(key), "full")
    lookup_df = right_df.select(
        *key, struct(*right_df.drop(*key).columns).alias("_answer")
    )
    matched_df = _union_and_aggregate_by_key(
        [left_df, lookup_df], key, buckets, first("_answer", ignorenulls=True)
    )
    is_unmatched = count("*").over(Window.partitionBy(*key)) == 1
    joined_df = matched_df.withColumn(
        "_is_kept", isnull("_answer") | is_unmatched
    ).filter("_is_kept")
    return joined_df.select(*key, *left_df.drop(*key).columns, "_match.*")


def replace_rows_by_key(
    existing_df: DataFrame,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: Sequence[str],
    buckets: int = 0,
) -> DataFrame:
    """Remove the rows of `existing_df` whose `key` appears in `deletes_df`, then add `inserts_df`.

    If `existing_df` is stored in `buckets`, the result keeps that bucketing, and only changes that are not already
    bucketed the same way are shuffled.
    """
    if not buckets:
        return existing_df.join(deletes_df, list(key), "anti").unionByName(inserts_df)
    tombstones_df = deletes_df.dropna(subset=list(key)).select(
        *key, lit(True).alias("_deletes")
    )
    dfs = [inserts_df.withColumn("_deletes", lit(False)), tombstones_df, existing_df]
    matched_df = _union_and_aggregate_by_key(dfs, key, buckets, bool_or("_deletes"))
    return matched_df.filter(~coalesce("_deletes", "_match", lit(False))).select(
        *key, *existing_df.drop(*key).columns
    )
