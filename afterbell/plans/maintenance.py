"""Table maintenance: compact small files and migrate tables to a different layout or format.

Neither job changes the data, and both are safe to interrupt and rerun. Like any writer, they need exclusive access.
"""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from afterbell.plans import refresh, restating, schedule, specs
from afterbell.plans.branches import run_in_parallel
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.tables import Table
from afterbell.sources.warehouse import Warehouse

TABLE_SPECS = tuple(
    spec for spec in vars(specs).values() if isinstance(spec, TableSpec)
)
MAX_WRITES_PER_PARTITION = 4
# Table notes: the layout fingerprint of a table version, and the notes to preserve because other jobs rely on them.
LAYOUT_NOTE = "arranged_as"
PRESERVED_NOTES = (
    refresh.RECEIPT,
    schedule.LAST_JOB_NOTE,
    restating.SETTLED,
    restating.DESCRIBES,
    "tally",
)


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of `files`, `bytes` and distinct `writes` per partition `folder`, without opening any file.

    Each write adds its own sorted files to every bucket or range that it touches, so reading one ticker opens about
    one file per write.
    """
    table.open()
    files_df = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    relative_path = substring_index("path", f"/{table.path.rpartition('/')[2]}/", -1)
    write_id = regexp_extract("path", "/part-[0-9]+-([0-9a-f-]{36})[^/]*$", 1)
    return files_df.groupBy(
        regexp_replace(relative_path, "/?[^/]+$", "").alias("folder")
    ).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        count_distinct(write_id).alias("writes"),
    )


def _force_bucketed_scan(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a no-op window, since Spark only reads each bucket in a single task when an operator requires it."""
    row_number = F.row_number().over(
        Window.partitionBy(spec.series).orderBy(*spec.series_order)
    )
    return df.withColumn("_place", row_number).filter(col("_place") > 0).drop("_place")


def compact_table(
    warehouse: Warehouse, spec: TableSpec, most_writes: int = MAX_WRITES_PER_PARTITION
) -> list[str]:
    """Rewrite partitions that contain files from more than `most_writes` writes, and return their folders.

    Other partitions are not read. A bucketed table is compacted to one sorted file per bucket without a shuffle.
    """
    if most_writes < 1:
        raise ValueError("even a compact partition comes from one write")
    table = warehouse.table(spec)
    fragmented_df = (
        get_partition_file_stats(table)
        .filter(col("writes") > most_writes)
        .select("folder")
    )
    folders = sorted(row.folder for row in fragmented_df.collect())
    table.rewrite(
        folders, lambda df: _force_bucketed_scan(df, spec) if table.buckets else df
    )
    return folders


def compact(
    warehouse: Warehouse,
    most_writes: int = MAX_WRITES_PER_PARTITION,
    tables: Sequence[TableSpec] = TABLE_SPECS,
) -> dict[str, list[str]]:
    """Run `compact_table` in parallel on each of `tables` that exists and has a date column."""
    dated_specs = (
        spec for spec in tables if spec.date_column and warehouse.table(spec).exists()
    )
    jobs = {
        spec.name: partial(compact_table, warehouse, spec, most_writes)
        for spec in dated_specs
    }
    return run_in_parallel(warehouse.spark, jobs)


def _storage(warehouse: Warehouse, spec: TableSpec) -> Endpoint:
    return warehouse.storage.get(spec.name, Endpoint())


def _layout_fingerprint(warehouse: Warehouse, spec: TableSpec) -> str:
    """Hash a table's layout and storage settings. Options may contain credentials, so only the hash is stored."""
    layout = warehouse.layout
    storage = _storage(warehouse, spec)
    settings = (
        list(layout.partitions(spec)),
        layout.buckets_of(spec),
        storage.format.lower(),
    )
    return hashlib.sha256(
        repr((settings, sorted(storage.options.items()))).encode()
    ).hexdigest()


def _copy_table(old: Table, new: Table, arrangement: str) -> None:
    notes = {
        name: value for name in PRESERVED_NOTES if (value := old.note(name)) is not None
    }
    new.replace(
        old.read(), old.extra_columns(), notes=notes | {LAYOUT_NOTE: arrangement}
    )


def rearrange(
    warehouse: Warehouse,
    layout: Layout,
    storage: Mapping[str, Endpoint] | None = None,
    tables: Sequence[TableSpec] = TABLE_SPECS,
) -> Warehouse:
    """Migrate tables to a new `layout`, and those in `storage` to a new format. Return the warehouse to use afterwards.

    Only tables whose files would differ are rewritten. Each is replaced atomically within its folder and keeps its
    extra columns and job notes, so updates can continue without a full refresh. If interrupted, rerun with the same
    arguments before any other job; tables that were already migrated are skipped.
    """
    storage = warehouse.storage | dict(storage or {})
    target = Warehouse(
        warehouse.spark, warehouse.namespace, warehouse.location, layout, storage
    )
    copy_jobs = {}
    for spec in tables:
        old = warehouse.table(spec)
        new = target.table(spec)
        target_fingerprint = _layout_fingerprint(target, spec)
        if _storage(warehouse, spec).path != _storage(target, spec).path:
            raise ValueError(f"{old.name} cannot change its path")
        if old.exists() and target_fingerprint not in (
            _layout_fingerprint(warehouse, spec),
            old.note(LAYOUT_NOTE),
        ):
            copy_jobs[spec.name] = partial(_copy_table, old, new, target_fingerprint)
    run_in_parallel(warehouse.spark, copy_jobs)
    return target
