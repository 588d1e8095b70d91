"""Table specifications and physical layout: partitioning, clustering and bucketing."""

import dataclasses
import math
import operator
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, pmod, trunc

GRAINS = ("year", "month", "day")
PARTITION_BYTES = 4 << 30
# Target bucket size (one task reads a whole bucket) and Spark's default maximum bucket count.
BUCKET_BYTES, MOST_BUCKETS = 512 << 20, 100_000
# Estimated memory per row while a task sorts, joins and writes its bucket, about 30 times the size on disk.
ROW_BYTES = 512


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, and the columns used to partition, cluster and bucket it.

    A table is partitioned by `date_column` truncated to the layout's grain and, if the layout is sharded, by a hash
    of `series`, falling back to the first `cluster_by` column. Within a partition, each file holds one sorted range
    of `cluster_by`, which enables file skipping and lets large partitions be written in parallel. Without
    `cluster_by` or shards, rows are written without a shuffle.

    `series` names a column with at most as many rows per value as there are calendar days, such as the ticker of
    daily bars. Bucketing requires such a column, because a single task writes and reads all rows for a value.
    """

    name: str
    columns: str
    cluster_by: tuple[str, ...] = ()
    date_column: str | None = None
    series: str | None = None

    @property
    def series_order(self) -> list[str]:
        return [name for name in (self.series, self.date_column) if name]


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucketing settings. A merge rewrites whole partitions, so aim for a few gigabytes each.

    With `buckets`, each file in a partition holds one hash bucket of the series column, sorted by series and date.
    The bucketing is registered in the catalog, so windows, aggregations and joins by series avoid a shuffle.
    """

    grain: str = "year"
    shards: int = 1
    buckets: int = 0

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"the grain must be one of {GRAINS}, not {self.grain!r}")
        if self.shards < 1:
            raise ValueError("there must be at least one shard")
        # Shards and buckets use the same hash, so a multiple maps each bucket to one shard and one file per period.
        if self.buckets < 0 or self.buckets % self.shards:
            raise ValueError(
                "the number of buckets must be a multiple of the number of shards"
            )

    @classmethod
    def fitting(
        cls, table_bytes: int, df: DataFrame, date_column: str = "trade_date"
    ) -> "Layout":
        """Return the coarsest layout whose largest partition fits in `PARTITION_BYTES`, given the size of `df`.

        Dates are scanned only if the table exceeds one partition. Rows with a null date are not stored.
        """
        if table_bytes <= PARTITION_BYTES:
            return cls("year")
        monthly_counts = (
            df.groupBy(F.year(date_column), month(date_column)).count().collect()
        )
        row_bytes = table_bytes / max(1, sum(count for _, _, count in monthly_counts))
        monthly_bytes = [
            (year, count * row_bytes)
            for year, _, count in monthly_counts
            if year is not None
        ]
        yearly_bytes = Counter()
        for year, size in monthly_bytes:
            yearly_bytes[year] += size
        if max(yearly_bytes.values(), default=0) <= PARTITION_BYTES:
            return cls("year")
        return cls(
            "month", math.ceil(max(size for _, size in monthly_bytes) / PARTITION_BYTES)
        )

    def bucketed(self, table_bytes: int, cores: int) -> "Layout":
        """Return a copy with buckets of about `BUCKET_BYTES`, and enough of them to keep all cores busy."""
        target_buckets = max(cores, table_bytes / BUCKET_BYTES)
        buckets_per_shard = min(
            math.ceil(target_buckets / self.shards), MOST_BUCKETS // self.shards
        )
        return dataclasses.replace(self, buckets=buckets_per_shard * self.shards)

    def bucketed_for(self, row_count: int, cores: int) -> "Layout":
        """Like `bucketed`, but sized by estimated memory use so that a task can sort its bucket without spilling."""
        return self.bucketed(row_count * ROW_BYTES, cores)

    @property
    def period_column(self) -> str:
        return f"{self.grain}_partition"

    @property
    def shard_column(self) -> str:
        return f"shard_of_{self.shards}"

    def period_of(self, timestamp: Column) -> Column:
        day = timestamp.cast("date")
        return day if self.grain == "day" else trunc(day, self.grain)

    def shard_of(self, column: str) -> Column:
        return pmod(F.hash(column), lit(self.shards))

    def partitions(self, spec: TableSpec) -> dict[str, Column]:
        """Map each partition column of a table to the expression that computes it."""
        partition_exprs = {}
        if spec.date_column:
            partition_exprs[self.period_column] = self.period_of(col(spec.date_column))
        if self.shards > 1 and (spec.series or spec.cluster_by):
            partition_exprs[self.shard_column] = self.shard_of(
                spec.series or spec.cluster_by[0]
            )
        return partition_exprs

    def buckets_of(self, spec: TableSpec) -> int:
        return self.buckets if spec.series else 0

    def arrange(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Add the partition columns and repartition `df` to match the output file layout.

        Spark skips the bucketing shuffle if `df` is read from a table with the same bucketing.
        """
        partition_exprs = self.partitions(spec)
        df = df.withColumns(partition_exprs)
        sort_columns = [*partition_exprs, *spec.cluster_by]
        if self.buckets_of(spec):
            return df.repartition(self.buckets, spec.series)
        if spec.cluster_by:
            return df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        # Without rebalancing, every task would write a file to every shard.
        return (
            df.hint("rebalance", *sort_columns)
            if self.shard_column in partition_exprs
            else df
        )

    def split_at(
        self, start_dates_df: DataFrame, series: str, start: Column
    ) -> tuple[Column, Column] | None:
        """Return two partition filters for the given series: one up to their `start` dates, and one from them onward.

        The filters apply to any date-partitioned table of these series. Returns None if `start_dates_df` is empty.
        Collects one row per shard to the driver.
        """
        period = self.period_of(start)
        shard_bounds = (
            start_dates_df.groupBy(self.shard_of(series))
            .agg(F.max(period), F.min(period))
            .collect()
        )

        def build_filter(compare, bound_index: int) -> Column:
            shards_by_bound = defaultdict(list)
            for row in shard_bounds:
                shards_by_bound[row[bound_index]].append(row[0])
            shard = col(self.shard_column) if self.shards > 1 else lit(0)
            filters = (
                compare(col(self.period_column), bound) & shard.isin(ids)
                for bound, ids in shards_by_bound.items()
            )
            return reduce(operator.or_, filters)

        return (
            (build_filter(operator.le, 1), build_filter(operator.ge, 2))
            if shard_bounds
            else None
        )
