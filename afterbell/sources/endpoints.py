"""Data sources and sinks: files in any format, tables in any catalog, and connectors."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    startswith,
    xxhash64,
)
from pyspark.sql.types import NullType, StringType, StructField, StructType

from afterbell.functions.text import blank_to_null
from afterbell.sources import catalog
from afterbell.sources.columns import (
    conform_to_schema,
    infer_column_types,
    merged,
    sanitize_column_names,
)
from afterbell.sources.files import HadoopFiles

# Spark's defaults trim whitespace, escape with backslashes, drop NUL characters and end a record at any line break.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable, so cap the records per file.
    "csv": {
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": "2000000",
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
# Use gzip for reader compatibility, at its fastest level. It is not splittable either, so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "2000000",
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": "true",
        "mode": "FAILFAST",
        # Fail if the header does not match the schema, instead of silently swapping columns.
        "enforceSchema": "false",
        # Empty fields are null regardless. A sentinel that never occurs preserves a quoted "" as an empty string.
        "nullValue": "\uffffnull\uffff",
    },
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Endpoint:
    """A source or sink: files of a `format` at a `path`, a catalog `table`, or a connector configured by `options`.

    CSV and JSON default to options that round-trip every value and fail on malformed records. Caller options take
    precedence, e.g. `sep` for a different delimiter, or `multiLine=false` to read a large CSV file in parallel when
    its values contain no line breaks. Options may contain credentials and are excluded from the repr.
    """

    format: str | None = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str | None = None

    @classmethod
    def parse(cls, tokens: Sequence[str]) -> "Endpoint":
        """Parse `FORMAT [path=PATH] [OPTION=VALUE ...]` or `catalog table=NAME [OPTION=VALUE ...]`."""
        format_name, *settings = tokens
        if not all("=" in setting for setting in settings):
            raise ValueError(
                f"what follows the format {format_name!r} must be written KEY=VALUE"
            )
        options = dict(setting.split("=", 1) for setting in settings)
        if format_name != "catalog":
            return cls(format_name, options.pop("path", None), options)
        if "table" not in options:
            raise ValueError("a catalog needs table=NAME")
        return cls(
            options.pop("format", None), table=options.pop("table"), options=options
        )

    def _with_defaults(
        self, defaults: Mapping[str, Mapping[str, str]]
    ) -> dict[str, str]:
        overridden_keys = {name.lower() for name in self.options}
        format_defaults = defaults.get(str(self.format).lower(), {})
        return {
            name: value
            for name, value in format_defaults.items()
            if name.lower() not in overridden_keys
        } | dict(self.options)

    @property
    def read_options(self) -> dict[str, str]:
        return self._with_defaults(_READ_OPTIONS)

    @property
    def write_options(self) -> dict[str, str]:
        return self._with_defaults(_WRITE_OPTIONS)

    def compressed(self) -> "Endpoint":
        """Return this endpoint with gzip enabled for CSV and JSON, unless `compression` is set (even to none)."""
        if {"compression", "codec"} & {name.lower() for name in self.options}:
            return self
        return replace(
            self,
            options=self._with_defaults({"csv": _GZIP_OPTIONS, "json": _GZIP_OPTIONS}),
        )

    @property
    def is_positional(self) -> bool:
        """Whether Spark resolves this format's columns by position rather than by name."""
        return str(self.format).lower() == "csv"

    def reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.options(**self.read_options)
        return reader.format(self.format) if self.format else reader

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        extra: bool = False,
        as_text: Collection[str] = (),
    ) -> DataFrame:
        """Read the columns in `schema` by name, regardless of source order. Filters on them are pushed down.

        With `extra`, all undeclared columns are appended. Discovering them costs a pass over the Parquet or ORC
        footers, or over the JSON or CSV text. Files may then have different schemas and, with one more pass over
        CSV, different headers. CSV columns listed in `as_text` skip type inference and remain strings.
        An error is raised if a declared column is found to be missing. An empty directory yields no rows.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.path:
            dfs = [
                (
                    spark.read.options(**self.options).table(self.table)
                    if self.table
                    else self.reader(spark).load()
                )
            ]
        elif (extra or self.is_positional) and not HadoopFiles(spark).is_empty_folder(
            self.path
        ):
            path_groups = (
                self._files_by_header(spark)
                if extra and self.is_positional
                else [[self.path]]
            )
            dfs = [
                self._with_own_columns(spark, schema, paths) for paths in path_groups
            ]
        else:
            return (
                self.reader(spark).schema(schema).load(self.path).select(*schema.names)
            )

        df = _union_by_name(
            [self._plainly_named(source_df, schema) for source_df in dfs]
        )
        extra_df = df.drop(*schema.names) if extra else df.select()
        if self.is_positional:
            # Spark has already inferred the types of partition columns from the directory names.
            inferred_schema = infer_column_types(
                extra_df.drop(
                    *as_text,
                    *(
                        name
                        for name, data_type in extra_df.dtypes
                        if data_type != "string"
                    ),
                )
            )
            df = df.withColumns(
                {column.name: _parse_column(column) for column in inferred_schema}
            )
        return conform_to_schema(
            df, StructType([*schema, *df.select(*extra_df.columns).schema])
        )

    def _plainly_named(self, df: DataFrame, schema: StructType) -> DataFrame:
        df = df.toDF(*sanitize_column_names(df.columns))
        existing_columns = {name.lower() for name in df.columns}
        if missing := [
            name for name in schema.names if name.lower() not in existing_columns
        ]:
            raise ValueError(f"{self} lacks the columns {missing}")
        return df

    def _files_by_header(self, spark: SparkSession) -> list[list[str]]:
        """Group file paths by header, for one scan per distinct header.

        Collects one row per file to the driver, which already holds the file listing.
        """
        lines = spark.read.options(**self.read_options).text(self.path)
        is_candidate = (col("_metadata.file_block_start") == 0) & (
            btrim("value", lit(" \r")) != ""
        )
        if comment := self.options.get("comment"):
            is_candidate &= ~startswith("value", lit(comment))
        lines = lines.filter(is_candidate).select(
            "_metadata.file_path",
            xxhash64("value").alias("line"),
            monotonically_increasing_id().alias("turn"),
        )
        paths_by_header = defaultdict(list)
        for path, header_hash in sorted(
            lines.groupBy("file_path").agg(min_by("line", "turn")).collect()
        ):
            # Escape special characters, because Spark treats every path as a glob pattern.
            paths_by_header[header_hash].append(
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path))
            )
        return (
            list(paths_by_header.values())
            if len(paths_by_header) > 1
            else [[self.path]]
        )

    def _with_own_columns(
        self, spark: SparkSession, schema: StructType, paths: list[str]
    ) -> DataFrame:
        """Read all columns from the files, using the types declared in `schema` where available."""
        declared_types = {column.name.lower(): column.dataType for column in schema}
        options = {}
        inference_options = {"mergeSchema": "true"}
        if paths != [self.path] and HadoopFiles(spark).exists(self.path):
            options["basePath"] = self.options.get("basePath", self.path)
        if self.is_positional and any("\\" in path for path in paths):
            # Spark ignores glob escapes in paths when reading the header in multiline mode.
            inference_options["multiLine"] = "false"
        file_schema = (
            self.reader(spark).load(paths, **options, **inference_options).schema
        )
        if self.is_positional and any(
            name.endswith("\r") for name in file_schema.names
        ):
            options["lineSep"] = "\r\n"
            file_schema = (
                self.reader(spark).load(paths, **options, **inference_options).schema
            )
        names = (name.lower() for name in sanitize_column_names(file_schema.names))
        fields = [
            StructField(column.name, declared_types.get(name, column.dataType))
            for column, name in zip(file_schema, names)
        ]
        return self.reader(spark).schema(StructType(fields)).load(paths, **options)

    def write(self, df: DataFrame) -> None:
        """Overwrite a catalog table or connector target, atomically where supported, or write to a new directory.

        Spark's built-in catalog cannot replace a table, so there the target becomes a view over the latest version.
        Tables and views in that catalog that this library did not create are never replaced, nor are existing files
        at `path`. A warehouse table can be stored at that path instead.
        """
        if self.table:
            self._replace_table(df)
        else:
            has_path = self.path or "path" in map(str.lower, self.options)
            df.write.options(**self.write_options).save(
                self.path, self.format, "error" if has_path else "overwrite"
            )

    def _replace_table(self, df: DataFrame) -> None:
        writer = df.writeTo(self.table).options(**self.options)
        try:
            (writer.using(self.format) if self.format else writer).createOrReplace()
        except AnalysisException as exc:
            is_unsupported = exc.getCondition() == "UNSUPPORTED_FEATURE.TABLE_OPERATION"
            if not (
                is_unsupported and catalog.can_replace_view(df.sparkSession, self.table)
            ):
                raise
            catalog.replace_table_via_view(df, self)


def _parse_column(column: StructField) -> Column:
    if column.dataType == NullType():
        return lit(None)
    return (
        col(column.name)
        if column.dataType == StringType()
        else blank_to_null(column.name).cast(column.dataType)
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, merging their schemas and filling missing columns with null."""
    schema = reduce(merged, (df.schema for df in dfs))
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))


def read_sources(
    spark: SparkSession,
    sources: Mapping[str, Endpoint],
    schema: str,
    extra: bool = False,
    label: str | None = None,
) -> DataFrame:
    """Read and union the named sources. If `label` is given, store each row's source name in that column."""
    dfs = [source.read(spark, schema, extra) for source in sources.values()]
    if label:
        dfs = [df.withColumn(label, lit(name)) for name, df in zip(sources, dfs)]
    return _union_by_name(dfs)
