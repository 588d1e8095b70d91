"""Name sanitization, type inference and schema evolution for undeclared columns.

A column that has only ever been null has type void, and takes the type of its first non-null values.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, nvl2, when
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*+)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?"
)
# Regex for the string form of each type. Digits with a leading zero are treated as identifiers and remain strings.
_TYPE_PATTERNS = {
    LongType(): _INTEGER_PATTERN,
    DoubleType(): rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|nan|-?Infinity|-?inf",
    BooleanType(): "(?i:true|false)",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
    TimestampType(): rf"{_TIMESTAMP_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})",
}


def sanitize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert headers to identifiers valid in any format or catalog, e.g. 'Adj Close' becomes Adj_Close."""
    names = [re.sub(r"[^A-Za-z0-9]+", "_", header).strip("_") for header in headers]
    names = [
        name if name[:1].isalpha() else f"column_{name or position}"
        for position, name in enumerate(names, 1)
    ]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"some of the headings {list(headers)} cannot be told apart")
    return names


def common_type(one: DataType, other: DataType) -> DataType:
    """Return the common supertype. Numeric and date types widen; other mismatched atomic types fall back to string."""
    data_types = [
        data_type for data_type in (one, other) if data_type != NullType()
    ] or [one]
    if len(set(data_types)) == 1:
        return data_types[0]
    for type_family, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
        ((DateType, TimestampNTZType), TimestampNTZType()),
        (AtomicType, StringType()),
    ):
        if all(isinstance(data_type, type_family) for data_type in data_types):
            return widest_type
    raise ValueError(
        f"no column can hold both {one.simpleString()} and {other.simpleString()}"
    )


def merged(known: StructType, delivered: StructType) -> StructType:
    """Merge two schemas, widening existing columns as needed and appending new ones. Names are case-insensitive."""
    fields = {}
    for field in (*known, *delivered):
        existing = fields.get(field.name.lower(), field)
        fields[field.name.lower()] = StructField(
            existing.name, common_type(existing.dataType, field.dataType)
        )
    return StructType(list(fields.values()))


def get_untyped_columns(schema: StructType) -> list[str]:
    """Return the names of void (NullType) columns, which cannot be written to files."""
    return [field.name for field in schema if field.dataType == NullType()]


def build_storage_schema(
    declared_schema: StructType, extra_schema: StructType
) -> StructType:
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in extra_schema
                if field.name not in get_untyped_columns(extra_schema)
            ),
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order, casing and types of `schema`, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    columns = (
        col(name) if name.lower() in existing_columns else lit(None)
        for name in schema.names
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        )
    )


def infer_column_types(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column, in a single aggregation over all rows."""
    candidate_types = [*_TYPE_PATTERNS, StringType()]

    def collect_type_indices(column: Column) -> Column:
        type_matches = (
            when(
                column.rlike(rf"\A(?:{pattern})\z"),
                nvl2(column.try_cast(data_type), lit(index), lit(-1)),
            )
            for index, (data_type, pattern) in enumerate(_TYPE_PATTERNS.items())
        )
        return collect_set(when(column != "", coalesce(*type_matches, lit(-1))))

    indices_by_column = (
        df.agg(*(collect_type_indices(col(name)) for name in df.columns)).first()
        if df.columns
        else ()
    )
    inferred_types = (
        reduce(common_type, (candidate_types[index] for index in indices), NullType())
        for indices in indices_by_column
    )
    return StructType(list(map(StructField, df.columns, inferred_types)))
