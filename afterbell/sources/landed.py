"""Readers for input tables, each stored in the data directory as a file or directory named `<table>.<format>`."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.schemas import INPUT_TABLES
from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles

INPUT_FORMATS = ("parquet", "orc", "json", "csv")


def find_input_source(spark: SparkSession, data_dir: str, table: str) -> Endpoint:
    """Return an endpoint for the first `<table>.<format>` found in `data_dir`."""
    files = HadoopFiles(spark)
    for file_format in INPUT_FORMATS:
        if files.exists(path := f"{str(data_dir).rstrip('/')}/{table}.{file_format}"):
            return Endpoint(file_format, path)
    raise FileNotFoundError(
        f"{data_dir} has no table {table} as any of {', '.join(INPUT_FORMATS)}"
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference pass."""
    return find_input_source(spark, data_dir, table).read(spark, INPUT_TABLES[table])
