"""Lossless CSV staging files and the external tables defined over them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from afterbell.sources.endpoints import Endpoint
from afterbell.sources.files import HadoopFiles
from afterbell.sources.scratch import broadcast_if_small, snapshot

_CSV_ENDPOINT = Endpoint("csv")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a staging directory with gzipped CSV files, each with a header."""
    df.write.mode("overwrite").options(**_CSV_ENDPOINT.compressed().write_options).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read staged CSV files without registering a table."""
    return spark.read.schema(schema).options(**_CSV_ENDPOINT.read_options).csv(path)


def infer_csv_schema(
    spark: SparkSession, path: str, text_columns: Sequence[str] = ()
) -> StructType:
    """Infer the schema of CSV files, keeping `text_columns` as strings.

    Without this override, a file of all-digit tickers would lose its leading zeros.
    """
    inferred_schema = (
        spark.read.options(**_CSV_ENDPOINT.read_options, inferSchema="true")
        .csv(path)
        .schema
    )
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in text_columns
                else field
            )
            for field in inferred_schema
        ]
    )


def register_csv(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> DataFrame:
    """Register a directory of CSV files as an external table."""
    return spark.catalog.createTable(
        table, path=path, source="csv", schema=schema, **_CSV_ENDPOINT.read_options
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write rows of `run_id`, `line_no` and `line_text` to a new directory, in the format `read_lines` expects."""
    sorted_df = lines_df.repartition("run_id").sortWithinPartitions("run_id", "line_no")
    sorted_df.select("run_id", "line_text").write.partitionBy("run_id").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read externally staged text files, one per `run_id=<number>` partition, as `run_id`, `line_no` and `line_text`.

    Large files are still read in parallel. Each task numbers the lines of its own split, and only
    per-split totals are combined to convert those IDs into line numbers. Raises `ValueError` if a
    run spans multiple files, because their order is undefined.
    """
    if HadoopFiles(spark).is_empty_folder(path):
        return spark.createDataFrame([], "run_id bigint, line_no int, line_text string")
    split_key = ["run_id", "part_start"]
    lines_df = snapshot(
        spark.read.schema("value string, run_id bigint")
        .text(path)
        .select(
            "run_id",
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("part_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*split_key, "file").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    running_window = Window.partitionBy("run_id").orderBy("part_start")
    offset = F.sum("size").over(running_window) - col("last_serial")
    is_multi_file = F.min("file").over(running_window) != F.max("file").over(
        running_window
    )
    offsets_df = broadcast_if_small(
        splits_df.select(
            *split_key, offset.alias("shift"), is_multi_file.alias("is_mixed")
        )
    )
    if multi_file_run := offsets_df.filter("is_mixed").first():
        raise ValueError(
            f"run {multi_file_run.run_id} has more than one file in {path}"
        )
    line_no = (col("serial") + col("shift")).cast("int")
    return lines_df.join(offsets_df, split_key).select(
        "run_id", line_no.alias("line_no"), "line_text"
    )
