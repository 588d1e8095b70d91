"""DataFrame utilities shared by the operators."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.llm.arrays import as_numpy, run_offsets, run_start_mask
from afterbell.sources.files import HadoopFiles
from afterbell.sources.layout import MOST_BUCKETS
from afterbell.sources.scratch import create_scratch_dir

BATCH_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


class Workspace:
    """Temporary Parquet tables on shared storage. They survive executor loss and are deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark)
        self._tables = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and truncate the lineage."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        HadoopFiles(self._spark).remove(self._folder)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for the lifetime of the application. Use this when a returned DataFrame depends on them."""
    return Workspace(rows.sparkSession).store(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_in_blocks(rows: DataFrame, *sort_cols: str) -> tuple[DataFrame, int]:
    """Materialize wide rows so they can be joined without being shuffled. Return the DataFrame and its bucket count.

    Each partition becomes a `block`, and `place` is the zero-based row index within it, ordered by `sort_cols`. The
    output is bucketed by `block`, so a join on `block` shuffles only the other side. Spark reads bucketing metadata
    only from the catalog, so the files are registered as a table until they have been loaded.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.afterbell_{uuid.uuid4().hex}"
    num_buckets = min(
        max(get_shuffle_partitions(rows), spark.sparkContext.defaultParallelism),
        MOST_BUCKETS,
    )
    writer = (
        rows.withColumn("block", spark_partition_id())
        .write.bucketBy(num_buckets, "block")
        .sortBy(*sort_cols)
    )
    try:
        # `place` is a per-file row index, so each block must be written to a single file.
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{create_scratch_dir(spark)}/rows",
            compression="zstd",
            maxRecordsPerFile=0,
        )
        return (
            spark.table(table_name).select(
                "*", col("_metadata.row_index").alias("place")
            ),
            num_buckets,
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def whole_text(column: str = "text") -> Column:
    """Return the text column with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type):
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` in `column`. Oversized rows are separated from the rest."""
    for batch in batches:
        row_bytes = as_numpy(pc.binary_length(batch[column]).fill_null(0))
        total_bytes = int(row_bytes.sum()) + 1
        slice_ids = (
            np.cumsum(row_bytes, dtype=np.int64)
            * max(1, round(total_bytes / target_bytes))
            // total_bytes
        )
        offsets = run_offsets(run_start_mask(slice_ids, row_bytes > target_bytes))
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame, func: Callable, schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow` and release unused Arrow memory after each task.

    Python workers are reused across tasks and would otherwise each retain their peak memory allocation.
    """

    def run_and_release(batches):
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(run_and_release, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    size_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `work` to batches of bounded byte size, so that task memory does not depend on the partition's rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for batch in split_batches_by_bytes(batches, size_column, batch_bytes):
            yield _to_record_batch(work(batch), arrow_schema)

    return map_partitions(rows, process_partition, schema)


def build_output_schema(
    rows: DataFrame, keep: Sequence[str], schema: str
) -> StructType:
    """Return a schema of the `keep` columns of `rows` followed by the `schema` fields, which win on name conflicts."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    return StructType(
        [
            *rows.select(*passthrough_cols).schema.toNullable().fields,
            *added_schema.fields,
        ]
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Return the `keep` columns of each row plus the columns that `func` computes from its text."""

    def process_batch(batch):
        return {
            **{name: batch[name] for name in keep},
            **func(batch[column].fill_null("")),
        }

    input_df = rows.select(
        *(name for name in keep if name != column),
        make_valid_utf8(column).alias(column),
    )
    return map_batches(
        input_df, process_batch, build_output_schema(rows, keep, schema), column
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `work` to batches of complete groups, sorted by the integer column `key`.

    Intended for many small groups, where one call per group would be too expensive. The caller must bound the group
    size. `tasks` optionally sets the number of partitions.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_batch(batch):
        rows_per_slice = max(1, len(batch) * batch_bytes // (2 * batch.nbytes + 1))
        return (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )

    def process_partition(batches):
        buffer, buffered_bytes = [], 0
        for batch in itertools.chain.from_iterable(map(split_batch, batches)):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= batch_bytes:
                keys = as_numpy(batch[key])
                if last_group_start := int(np.searchsorted(keys, keys[-1])):
                    yield _to_record_batch(
                        work(
                            pa.concat_batches(
                                [*buffer[:-1], batch.slice(0, last_group_start)]
                            )
                        ),
                        arrow_schema,
                    )
                    buffer = [batch.slice(last_group_start)]
                    buffered_bytes = 0
        if buffer:
            yield _to_record_batch(work(pa.concat_batches(buffer)), arrow_schema)

    partitioned_df = rows.repartition(tasks, key) if tasks else rows.repartition(key)
    return map_partitions(
        partitioned_df.sortWithinPartitions(key), process_partition, schema
    )


def map_cogroups(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, pa.StructScalar], Columns],
    schema: str,
    tasks: int,
) -> DataFrame:
    """Apply `work` to each group of `rows` and the single `lookup_df` row with the same `key`, skipping unmatched keys.

    Makes one call per group, so the lookup row is transferred once instead of with every row. The caller must bound
    the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(group, lookup):
        if not (len(group) and len(lookup)):
            return arrow_schema.empty_table()
        columns = work(
            pa.concat_batches(group.to_batches()), lookup.to_struct_array()[0]
        )
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    grouped_rows, grouped_lookup = (
        df.repartition(tasks, key).groupBy(key) for df in (rows, lookup_df)
    )
    return grouped_rows.cogroup(grouped_lookup).applyInArrow(process_cogroup, schema)


def assign_range_blocks(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition to add the `block` column for `with_running_totals`, when the key distribution is unknown."""
    return store(
        rows.repartitionByRange(*sort_cols).withColumn("block", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    totals: Mapping[str, Column],
    sort_cols: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive prefix sums `totals` per `group_cols`, without shuffling a whole group to one task.

    `rows` must have a `block` column that splits each group into consecutive ranges of `sort_cols`. Sums are computed
    within each block, and only one subtotal per block is combined across the group. `rows` is read twice.
    """
    rows = rows.withColumn("_group", struct(lit(0), *group_cols))
    prior_blocks_window = (
        Window.partitionBy("_group")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy("_group", "block")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals_df = rows.groupBy("_group", "block").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    block_offsets_df = subtotals_df.select(
        "_group",
        "block",
        *(
            coalesce(F.sum(name).over(prior_blocks_window), lit(0)).alias(f"_{name}")
            for name in totals
        ),
    )
    total_cols = {
        name: col(f"_{name}") + F.sum(value).over(block_window)
        for name, value in totals.items()
    }
    joined_df = rows.join(block_offsets_df, ["_group", "block"]).withColumns(total_cols)
    return joined_df.drop("_group", "block", *(f"_{name}" for name in totals))
