"""Skew-resistant window operations for groups of any size.

A regular window processes each group in a single task. These operators split a group into consecutive
blocks, apply the window per block, and propagate state across block boundaries through a small summary table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from afterbell.sources.scratch import checkpoint

FILL_BLOCK_ROWS = 1 << 15


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    position_col: str,
    block_rows: int = FILL_BLOCK_ROWS,
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value in the group. Leading nulls remain null.

    `position_col` must be an integer column that orders the rows of a group and is unique within it.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", floor(col(position_col) / block_rows))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*block_keys)
        .agg(
            max_by(column, when(col(column).isNotNull(), col(position_col))).alias(
                "_last"
            )
        )
        .select(
            *block_keys,
            last("_last", ignorenulls=True).over(preceding_blocks).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    fill_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(column, last(column, ignorenulls=True).over(fill_window))
        .join(carryover_df, block_keys, "left")
        .withColumn(column, coalesce(column, "_carried"))
        .select(*df.drop("_block").columns)
    )


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add a 1-based `position`, the `group_size`, and a `previous` struct of the preceding row's `carry` columns.

    Keys must be non-null and `order_by` must be unique within a group. Blocks are range partitions, so they
    stay balanced under skew; a checkpoint ensures that both branches of the plan see the same boundaries.
    Spark chooses the number of blocks by default.
    """
    block_keys = [*keys, "_block"]
    partitioned_df = (
        df.repartitionByRange(blocks, *keys, *order_by)
        if blocks
        else df.repartitionByRange(*keys, *order_by)
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_block", spark_partition_id())
    )
    carry_struct = struct(*carry)

    group_window = Window.partitionBy(*keys).orderBy("_block")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only one group can span each partition boundary, so this has at most two rows per block.
    split_groups_df = (
        partitioned_df.groupBy(*block_keys)
        .agg(
            count("*").alias("_rows"),
            max_by(carry_struct, struct(*order_by)).alias("_last"),
        )
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window) - col("_rows"),
                "_elsewhere": F.sum("_rows").over(full_group_window) - col("_rows"),
                "_previous": lag("_last").over(group_window),
            }
        )
        .filter(col("_elsewhere") > 0)
        .select(*block_keys, "_before", "_elsewhere", "_previous")
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequence_cols = [
        (row_number().over(block_window) + zeroifnull("_before")).alias("position"),
        (count("*").over(full_block_window) + zeroifnull("_elsewhere")).alias(
            "group_size"
        ),
    ]
    if carry:
        sequence_cols.append(
            coalesce(lag(carry_struct).over(block_window), "_previous").alias(
                "previous"
            )
        )
    return partitioned_df.join(broadcast(split_groups_df), block_keys, "left").select(
        *df.columns, *sequence_cols
    )
