"""Partitioned, clustered file-based tables that support replace, append and merge."""

import dataclasses
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import bool_or, col, concat, concat_ws, count, lit
from pyspark.sql.types import StructField, StructType

from afterbell.functions.dates import MonthRange
from afterbell.sources import catalog
from afterbell.sources.columns import (
    conform_to_schema,
    merged,
    build_storage_schema,
    get_untyped_columns,
)
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.matching import replace_rows_by_key
from afterbell.sources.rules import ValidationRule, ValidationCounts, write_validated
from afterbell.sources.scratch import broadcast_if_small

type Revision = Callable[[DataFrame], DataFrame]

# Properties used to register a version in the catalog, unless the version stores its own.
_DEFAULT_TABLE_PROPERTIES = {"format": "parquet", "buckets": 0, "extra": []}
# Versions written by this process. Only their files are ever deleted.
_own_versions: set[str] = set()


class Table:
    """A versioned table whose catalog name points to the latest committed version.

    Each replacement writes a new directory under the storage path, with its own backing table in the catalog. The
    table name is a view that is switched to it atomically, so readers always see a complete version.

    Storage is the source of truth: a session with a stale catalog syncs it on first use. Only one job may write
    at a time. Superseded files from earlier runs are left to the storage's lifecycle policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        storage: Endpoint,
        spec: TableSpec,
        layout: Layout,
    ):
        self.spark = spark
        self.name = name
        self._declared = StructType.fromDDL(spec.columns)
        self._extra = StructType()
        self._storage = storage
        self._root = storage.path
        self._spec = spec
        self._layout = layout
        self._partitions = layout.partitions(spec)
        self.buckets = layout.buckets_of(spec)
        self._files = HadoopFiles(spark)
        self._exposed = None

    @property
    def schema(self) -> StructType:
        """The storage schema: the declared columns plus, once the table is open, any typed extra columns."""
        return build_storage_schema(self._declared, self._extra)

    def extra_columns(self) -> StructType:
        """Return the columns beyond the declared schema. Untyped ones are void here and read as null strings."""
        self.open()
        return self._extra

    @property
    def path(self) -> str:
        """The directory of the current version."""
        return f"{self._root}/{self._versions()[-1]}"

    def exists(self) -> bool:
        return bool(self._versions())

    def open(self) -> None:
        """Register the table, creating an empty one if it does not exist, and complete any interrupted merge."""
        if not self.exists():
            version = self._next_version()
            self._files.make_folder(f"{self._root}/{version}")
            self._commit(version, StructType())
        properties = self._stored_form()
        self._check_layout(properties)
        self._extra = StructType(list(map(StructField.fromJson, properties["extra"])))
        self._expose(self._versions()[-1])
        for entry in self._unsettled_entries():
            self._apply(entry)
            self._files.write_text(f"{entry}/settled", "")

    def note(self, name: str) -> str | None:
        """Read a sidecar metadata file of the current version. It is not carried over when the table is replaced."""
        return self._files.read_text(f"{self.path}/_{name}") if self.exists() else None

    def write_note(self, name: str, text: str) -> None:
        self._files.write_text(f"{self.path}/_{name}", text)

    def tally(self) -> ValidationCounts | None:
        """Return the validation counts from the last `replace`, or None if it had no rules."""
        return (
            ValidationCounts(**json.loads(text))
            if (text := self.note("tally"))
            else None
        )

    def _versions(self) -> list[str]:
        return self._files.names(f"{self._root}/finished")

    def _next_version(self) -> str:
        number = int(self._versions()[-1].partition("_")[0]) + 1 if self.exists() else 1
        return f"{number:09}_{uuid.uuid4().hex[:8]}"

    def _form(self, extra: StructType) -> dict:
        return {
            "format": self._storage.format.lower(),
            "buckets": self.buckets,
            "extra": extra.jsonValue()["fields"],
        }

    def _stored_form(self) -> dict:
        text = self._files.read_latest(f"{self.path}/_form")
        return json.loads(text) if text else _DEFAULT_TABLE_PROPERTIES

    def _commit(self, version: str, extra: StructType) -> None:
        if self._form(extra) != _DEFAULT_TABLE_PROPERTIES:
            self._files.write_latest(
                f"{self._root}/{version}/_form", json.dumps(self._form(extra))
            )
        self._files.write_text(f"{self._root}/finished/{version}", "")
        _own_versions.add(f"{self._root}/{version}")

    def _stored_name(self, version: str) -> str:
        return f"{self.name}_{version}"

    def _expose(self, version: str) -> None:
        """Point the table's view at `version`, including any columns added since it was written."""
        if self._exposed == (version, self._extra):
            return
        backing_table = self._stored_name(version)
        if not self.spark.catalog.tableExists(backing_table):
            endpoint = dataclasses.replace(
                self._storage, path=f"{self._root}/{version}"
            )
            schema = self._no_rows().withColumns(self._partitions).schema
            catalog.register(
                self.spark, backing_table, endpoint, schema, self._spec, self._layout
            )
        elif self._extra:
            catalog.add_missing_columns(self.spark, backing_table, self.schema)
        catalog.create_or_replace_view(
            self.spark,
            self.name,
            backing_table,
            [*self._names(), *self._partitions],
            get_untyped_columns(self._extra),
        )
        self._exposed = version, self._extra

    def _names(self) -> list[str]:
        return self._declared.names + self._extra.names

    def _retire(self, version: str) -> None:
        if (version_dir := f"{self._root}/{version}") in _own_versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._stored_name(version)}")
            self._files.remove(f"{self._root}/finished/{version}")
            self._files.remove(version_dir)
            _own_versions.remove(version_dir)

    def read(
        self, months: MonthRange | None = None, partitions: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by month range or `partitions` predicate. Other partitions are pruned."""
        self.open()
        df = self.spark.table(self.name)
        if months:
            period = col(self._layout.period_column)
            overlaps = (period >= self._layout.period_of(lit(months.start))) & (
                period < months.end
            )
            df = df.filter(overlaps & months.contains(self._spec.date_column))
        return (df if partitions is None else df.filter(partitions)).select(
            *self._names()
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` belong to."""
        self.open()
        return self._read_folders(
            self._stored(self._folders_of(df) if self._partitions else [""])
        )

    def unique_key(self) -> ValidationRule:
        """Return a uniqueness rule for the `cluster_by` columns. The check reuses the clustering shuffle."""
        window = Window.partitionBy(*self._partitions, *self._spec.cluster_by)
        return ValidationRule(
            f"the same {' and '.join(self._spec.cluster_by)} as another",
            count("*").over(window) == 1,
        )

    def replace(
        self,
        df: DataFrame,
        extra: StructType = StructType(),
        rules: Sequence[ValidationRule] = (),
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back. If the write fails or violates `rules`, nothing changes.

        The new version has the declared columns, the `extra` columns and the `notes` metadata. `df` may be derived
        from the table itself. The previous version stays readable for in-flight queries.
        """
        extra = self._admitted(StructType(), extra)
        version = self._next_version()
        version_dir = f"{self._root}/{version}"
        backing_table = self._stored_name(version)

        def write_version(output_df: DataFrame) -> None:
            self._writer(output_df).option("path", version_dir).saveAsTable(
                backing_table
            )

        try:
            output_df = self._arranged(df, extra)
            if rules:
                validation_counts = write_validated(output_df, rules, write_version)
                self._files.write_text(
                    f"{version_dir}/_tally",
                    json.dumps(dataclasses.asdict(validation_counts)),
                )
            else:
                write_version(output_df)
            for name, text in (notes or {}).items():
                self._files.write_text(f"{version_dir}/_{name}", text)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
            self._files.remove(version_dir)
            raise
        if self._storage.read_options != self._storage.write_options:
            self.spark.sql(f"DROP TABLE {backing_table}")
        self._commit(version, extra)
        self._extra = extra
        self._expose(version)
        for old_version in self._versions()[:-2]:
            self._retire(old_version)
        return self.spark.table(self.name).select(*self._names())

    def evolve(self, incoming_schema: StructType) -> None:
        """Merge `incoming_schema` into the extra columns. Existing rows read new columns as null.

        Data files are rewritten only if an existing column needs a wider type or the format is positional.
        """
        extra = self._admitted(self.extra_columns(), incoming_schema)
        if extra == self._extra:
            return
        is_widened = not set(self.schema) <= set(
            build_storage_schema(self._declared, extra)
        )
        if is_widened or self._storage.is_positional:
            self.replace(self.read().select(*self.schema.names), extra)
        else:
            self._files.write_latest(
                f"{self.path}/_form", json.dumps(self._form(extra))
            )
            self.open()

    def _admitted(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        reserved_names = {
            name.lower() for name in (*self._declared.names, *self._partitions)
        }
        if conflicts := [
            name for name in incoming_schema.names if name.lower() in reserved_names
        ]:
            raise ValueError(f"{self.name} has its own use for the columns {conflicts}")
        return merged(existing_schema, incoming_schema)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, leaving existing files untouched. Only the affected partitions are registered.

        CSV partitions are rewritten instead, because the catalog table's read options are unsuitable for writing.
        """
        self.open()
        if self._storage.is_positional:
            self.merge(
                df,
                lambda existing_df: existing_df.unionByName(
                    self._fitted(df, self._extra)
                ),
            )
        else:
            self._arranged(df, self._extra).write.insertInto(
                backing_table := self._stored_name(self._versions()[-1])
            )
            # Refresh explicitly, because `df` may belong to another session, as streaming micro-batches do.
            self.spark.catalog.refreshTable(backing_table)

    def upsert(
        self, df: DataFrame, key: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Insert `df`, replacing existing rows with the same key. A key must not move between partitions.

        Pass `replacing` to delete a superset of the keys in `df`.
        """
        replacing = df if replacing is None else replacing
        self.merge(replacing, self._swapping(replacing, df, key))

    def apply_changes(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        is_update: Column,
        is_deletion: Column | None = None,
    ) -> None:
        """Upsert into a large table, where `is_update` marks the changes that replace an existing row.

        The key must determine the partition. Only partitions with updates are rewritten. Insert-only partitions
        are appended to, so backfilling a ticker does not rewrite the full history. After an interruption, recompute
        `changes_df`. It is read while the table is being modified, so it must be materialized elsewhere.
        An update marked `is_deletion` only deletes the existing row. Bucketed tables do not shuffle existing rows.
        """
        self.open()
        is_upsert = lit(True) if is_deletion is None else ~is_deletion
        partition_dir = self._folder_name(self._partitions)
        affected_partitions = (
            changes_df.filter(is_update | is_upsert)
            .groupBy(partition_dir)
            .agg(bool_or(is_update))
            .collect()
        )
        rewrite_dirs = sorted(
            name for name, has_update in affected_partitions if has_update
        )
        if rewrite_dirs:
            updates_df = changes_df.filter(is_update).select(*key)
            updates_df = (
                updates_df if self._buckets_for(key) else broadcast_if_small(updates_df)
            )
            self.rewrite(
                rewrite_dirs,
                self._swapping(
                    updates_df,
                    changes_df.filter(is_upsert & partition_dir.isin(rewrite_dirs)),
                    key,
                ),
            )
        if len(rewrite_dirs) < len(affected_partitions):
            self.append(
                changes_df.filter(is_upsert & ~partition_dir.isin(rewrite_dirs))
            )

    def merge(self, source_df: DataFrame, transform: Revision) -> None:
        """Rewrite only the partitions that the rows of `source_df` belong to.

        `transform` maps the existing rows of those partitions to their new contents. The result is written once to
        a staging directory and then renamed into place. An interruption between renames loses no data: the swap
        is completed the next time the table is opened.
        """
        self.open()
        self.rewrite(self._folders_of(source_df), transform)

    def _swapping(
        self, deletes_df: DataFrame, inserts_df: DataFrame, key: Sequence[str]
    ) -> Revision:
        return lambda existing_df: replace_rows_by_key(
            existing_df,
            deletes_df,
            self._fitted(inserts_df, self._extra),
            key,
            self._buckets_for(key),
        )

    def _buckets_for(self, key: Sequence[str]) -> int:
        """Return the bucket count if `key` starts with the bucketing column, otherwise 0."""
        return self.buckets if key[0] == self._spec.series else 0

    def rewrite(self, partition_dirs: Sequence[str], transform: Revision) -> None:
        """Like `merge`, but for an explicit list of partition directories. The table must be open."""
        if not partition_dirs:
            return
        transformed_df = transform(self._read_folders(self._stored(partition_dirs)))
        if not self._partitions:
            self.replace(transformed_df, self._extra)
            return
        entry = f"{self.path}.journal/{uuid.uuid4().hex}"
        writer = self._writer(self._arranged(transformed_df, self._extra)).option(
            "path", f"{entry}/rows"
        )
        if self.buckets:
            # Bucketed writes require a catalog table. This one is external, so dropping it keeps its files.
            writer.saveAsTable(temp_table := f"{self.name}_{entry.rpartition('/')[2]}")
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save()
        for partition_dir in partition_dirs:
            self._files.make_folder(f"{entry}/rows/{partition_dir}")
        self._files.write_text(f"{entry}/draft", json.dumps(partition_dirs))
        self._files.move(f"{entry}/draft", f"{entry}/ready")
        self._apply(entry)
        self._files.remove(f"{entry}/ready")
        if self.path in _own_versions:
            self._files.remove(entry)

    def _unsettled_entries(self) -> list[str]:
        """Return the journal entries that were fully written but may not have been applied to the table."""
        journal_dir = f"{self.path}.journal"
        entries = (f"{journal_dir}/{name}" for name in self._files.names(journal_dir))
        return [
            e
            for e in entries
            if self._files.exists(f"{e}/ready")
            and not self._files.exists(f"{e}/settled")
        ]

    def _apply(self, entry: str) -> None:
        """Move the partitions of a journal entry into the table. This operation is idempotent."""
        path = self.path
        partition_dirs = json.loads(self._files.read_text(f"{entry}/ready"))
        for index, partition_dir in enumerate(partition_dirs):
            if self._files.exists(f"{entry}/rows/{partition_dir}"):
                self._swap_in(
                    f"{entry}/rows/{partition_dir}",
                    f"{path}/{partition_dir}",
                    f"{entry}/superseded_{index}",
                )
        specs = (
            re.sub("=([^/]*)", r"='\1'", partition_dir).replace("/", ", ")
            for partition_dir in partition_dirs
        )
        backing_table = self._stored_name(self._versions()[-1])
        self.spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
        )
        self.spark.catalog.refreshTable(backing_table)

    def _swap_in(self, source_dir: str, target_dir: str, backup_dir: str) -> None:
        if self._files.exists(target_dir):
            self._files.move(target_dir, backup_dir)
        self._files.make_folder(target_dir.rpartition("/")[0])
        self._files.move(source_dir, target_dir)

    def _check_layout(self, properties: dict) -> None:
        """Validate the stored format, bucketing and partitioning against the configured layout.

        Reading files with mismatched bucketing would silently return incorrect results.
        """
        if (properties["format"], properties["buckets"]) != (
            self._storage.format.lower(),
            self.buckets,
        ):
            raise ValueError(
                f"{self.name} is {properties['format']} in {properties['buckets']} buckets; say so, or replace it"
            )
        current_dir = self.path
        for expected_column in [*self._partitions, None]:
            name = self._files.any_data_name(current_dir)
            if name is None:
                return
            if (name.partition("=")[0] if "=" in name else None) != expected_column:
                raise ValueError(
                    f"{self.name} is not partitioned by {list(self._partitions)}; replace it first"
                )
            current_dir = f"{current_dir}/{name}"

    @staticmethod
    def _folder_name(values: Mapping[str, Column]) -> Column:
        """Build the relative partition path for `values`, or an empty string if there are none."""
        return concat_ws(
            "/",
            *(
                concat(lit(f"{name}="), value.cast("string"))
                for name, value in values.items()
            ),
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Collect the partition directories for `df`. Their number is bounded by the date range and shard count."""
        if not self._partitions:
            # Unlike `isEmpty`, this populates a cached DataFrame with all tasks in parallel.
            return [""] * df.limit(1).count()
        values_df = df.select(
            *(value.alias(name) for name, value in self._partitions.items())
        ).distinct()
        return sorted(
            row[0]
            for row in values_df.select(
                self._folder_name({n: values_df[n] for n in values_df.columns})
            ).collect()
        )

    def _stored(self, partition_dirs: Sequence[str]) -> list[str]:
        path = self.path
        return [
            partition_dir
            for partition_dir in partition_dirs
            if self._files.any_data_name(f"{path}/{partition_dir}")
        ]

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
        )

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            return self._no_rows()
        if self.buckets:
            # Read through the catalog, because a path-based read has no bucketing metadata.
            table_df = self.spark.table(self._stored_name(self._versions()[-1]))
            return table_df.filter(self._lies_in(partition_dirs)).select(
                *self.schema.names
            )
        path = self.path
        return (
            self._storage.reader(self.spark)
            .schema(self.schema)
            .load([f"{path}/{partition_dir}" for partition_dir in partition_dirs])
        )

    def _lies_in(self, partition_dirs: Sequence[str]) -> Column:
        """Build a filter for the given partitions, with per-column predicates to enable metastore partition pruning."""
        condition = self._folder_name(
            {name: col(name) for name in self._partitions}
        ).isin(list(partition_dirs))
        specs = [
            dict(part.split("=") for part in partition_dir.split("/") if part)
            for partition_dir in partition_dirs
        ]
        for name in self._partitions:
            parse = int if name == self._layout.shard_column else date.fromisoformat
            condition &= col(name).isin(sorted({parse(spec[name]) for spec in specs}))
        return condition

    def _fitted(self, df: DataFrame, extra: StructType) -> DataFrame:
        """Conform `df` to the storage schema. Declared columns are required; extra columns are optional."""
        if not extra:
            return df.select(*self._declared.names)
        reordered_df = df.select(
            *self._declared.names, *df.drop(*self._declared.names).columns
        )
        return conform_to_schema(
            reordered_df, build_storage_schema(self._declared, extra)
        )

    def _arranged(self, df: DataFrame, extra: StructType) -> DataFrame:
        return self._layout.arrange(self._spec, self._fitted(df, extra))

    def _writer(self, output_df: DataFrame) -> DataFrameWriter:
        writer = output_df.write.format(self._storage.format).options(
            **self._storage.write_options
        )
        if self.buckets:
            writer = writer.bucketBy(self.buckets, self._spec.series).sortBy(
                *self._spec.series_order
            )
        return writer.partitionBy(*self._partitions) if self._partitions else writer
