"""Column expressions. All use only Spark built-in functions and are safe under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value
