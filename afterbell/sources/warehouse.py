"""A warehouse: a catalog namespace and a root directory for its tables, staging files and checkpoints."""

import dataclasses
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterbell.sources import staging
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles
from afterbell.sources.layout import Layout, TableSpec
from afterbell.sources.scratch import create_scratch_dir
from afterbell.sources.tables import Table


def _validate_identifier(name: str) -> str:
    """Require a plain identifier, because names are interpolated into SQL statements and paths."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


class Warehouse:
    """A namespace of external tables. Dropping a table from the catalog keeps its files.

    Tables are stored as Parquet under `location`, unless `storage` overrides the format, options or path by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        layout: Layout | None = None,
        storage: Mapping[str, Endpoint] | None = None,
    ):
        self.spark = spark
        self.layout = layout or Layout()
        self.storage = dict(storage or {})
        if any(endpoint.table for endpoint in self.storage.values()):
            raise ValueError(
                "warehouse tables are files; publish them to another catalog instead"
            )
        self.namespace = _validate_identifier(namespace)
        self.files = HadoopFiles(spark)
        self.location = self.files.absolute(str(location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :location",
            args={"location": self.location},
        )

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        layout: Layout | None = None,
        storage: Mapping[str, Endpoint] | None = None,
    ) -> "Warehouse":
        """Create an empty warehouse in a shared scratch directory that is deleted when the application exits."""
        return cls(
            spark,
            f"afterbell_{uuid.uuid4().hex[:12]}",
            create_scratch_dir(spark),
            layout,
            storage,
        )

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{_validate_identifier(name)}"

    def folder(self, subdir: str, name: str) -> str:
        return f"{self.location}/{subdir}/{_validate_identifier(name)}"

    def table(self, spec: TableSpec) -> Table:
        storage = self.storage.get(spec.name, Endpoint())
        root = (
            self.files.absolute(storage.path)
            if storage.path
            else self.folder("tables", spec.name)
        )
        return Table(
            self.spark,
            self.qualified(spec.name),
            dataclasses.replace(storage, path=root),
            spec,
            self.layout,
        )

    def read(self, name: str) -> DataFrame:
        """Read any table in the namespace by name."""
        return self.spark.table(self.qualified(name))

    def drop(self, name: str) -> None:
        """Drop a table or view from the catalog if it exists."""
        catalog = self.spark.catalog
        name = self.qualified(name)
        if catalog.tableExists(name):
            self.spark.sql(
                f"DROP {'VIEW' if catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}"
            )

    def attach(self, name: str, source: Endpoint, schema_ddl: str) -> None:
        """Register existing files as an external table without copying them. CSV column order must match the schema."""
        self.drop(name)
        path = self.files.absolute(source.path)
        schema = StructType.fromDDL(schema_ddl)
        self.spark.catalog.createTable(
            self.qualified(name), path, source.format, schema, **source.read_options
        )

    def stage(self, name: str, df: DataFrame) -> str:
        """Overwrite a staging directory with `df` as CSV and return its path."""
        staging_dir = self.folder("staging", name)
        staging.write_csv(df, staging_dir)
        return staging_dir

    def expose(self, name: str, path: str, schema: StructType) -> DataFrame:
        """Register CSV files as the external table `<name>_external`, replacing any existing definition."""
        self.drop(f"{name}_external")
        return staging.register_csv(
            self.spark, self.qualified(f"{name}_external"), path, schema
        )
