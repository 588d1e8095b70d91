"""Catalog DDL helpers for registering external tables and repointing views to new table versions."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterbell.sources.layout import Layout, TableSpec

if TYPE_CHECKING:
    from afterbell.sources.endpoints import Endpoint

# Distinguishes views managed by this library from user-created views.
VIEW_COMMENT = "The latest finished version of a table that afterbell maintains"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register(
    spark: SparkSession,
    name: str,
    endpoint: "Endpoint",
    schema: StructType,
    spec: TableSpec,
    layout: Layout,
) -> None:
    """Create an external table with the layout's partitioning and bucketing. `schema` includes partition columns."""
    options = endpoint.write_options | endpoint.read_options
    partition_columns = layout.partitions(spec)
    statement = f"CREATE TABLE {name} ({schema.toDDL()}) USING {_quote_identifier(endpoint.format)} LOCATION :path"
    if options:
        statement += f" OPTIONS ({', '.join(f'{_quote_identifier(key)} = :v{index}' for index, key in enumerate(options))})"
    if partition_columns:
        statement += f" PARTITIONED BY ({', '.join(partition_columns)})"
    if num_buckets := layout.buckets_of(spec):
        statement += f" CLUSTERED BY ({spec.series}) SORTED BY ({', '.join(spec.series_order)}) INTO {num_buckets} BUCKETS"
    option_params = {
        f"v{index}": str(value) for index, value in enumerate(options.values())
    }
    spark.sql(statement, {"path": endpoint.path, **option_params})
    if partition_columns:
        spark.catalog.recoverPartitions(name)


def add_missing_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    existing_columns = spark.table(name).columns
    if missing := StructType(
        [field for field in schema if field.name not in existing_columns]
    ):
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({missing.toDDL()})")


def create_or_replace_view(
    spark: SparkSession,
    view: str,
    table: str,
    columns: Sequence[str],
    null_columns: Sequence[str] = (),
) -> None:
    """Atomically create or replace a view that selects `columns` from a table.

    Those in `null_columns` are selected as null strings and need not exist in the table.
    """
    select_list = ", ".join(
        (
            f"string(NULL) AS {_quote_identifier(name)}"
            if name in null_columns
            else _quote_identifier(name)
        )
        for name in columns
    )
    # Use ALTER VIEW for an existing view, because replacing it would drop it first.
    ddl_prefix = (
        f"ALTER VIEW {view}"
        if spark.catalog.tableExists(view)
        else f"CREATE VIEW {view} COMMENT '{VIEW_COMMENT}'"
    )
    spark.sql(f"{ddl_prefix} AS SELECT {select_list} FROM {table}")


def can_replace_view(spark: SparkSession, name: str) -> bool:
    """Return whether the name is unused or refers to a view created by `create_or_replace_view`."""
    return (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).description == VIEW_COMMENT
    )


def replace_table_via_view(df: DataFrame, target: "Endpoint") -> None:
    """Atomically replace a table in a catalog that does not support REPLACE TABLE, such as a Hive metastore.

    Write the data to a new table named after the target with a timestamp suffix, then repoint the target view to it.
    A failed write leaves the view unchanged. Previous versions are retained for in-flight readers.
    """
    suffix = f"_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    versioned_table = re.sub("(?=`?$)", suffix, target.table, count=1)
    df.write.options(**target.write_options | target.read_options).saveAsTable(
        versioned_table, target.format
    )
    create_or_replace_view(df.sparkSession, target.table, versioned_table, df.columns)
