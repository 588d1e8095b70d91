"""Data quality rules that are evaluated during the write, so validation needs no extra pass over the data."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

MAX_DISPLAY_CHARS = 200
_VIOLATION_PREFIX = "broken rule: "


class RuleViolationError(ValueError):
    """Raised when a write fails validation. No rows have been committed to the table."""


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A row-level check. `holds` must be true (null counts as a violation), and `fault` describes the violation.

    `tolerance` is the fraction of rows allowed to violate the rule. At 0, the first violation fails the write. At 1,
    violations are only counted.
    """

    fault: str
    holds: Column
    tolerance: float = 0.0

    def __post_init__(self):
        if not 0 <= self.tolerance <= 1:
            raise ValueError(
                f"a tolerance is a share between 0 and 1, not {self.tolerance}"
            )

    def alarm(self, columns: Sequence[str]) -> Column:
        """Return an expression that fails the task with the invalid row in the error message."""
        row_json = left(to_json(struct(*columns)), lit(MAX_DISPLAY_CHARS))
        return raise_error(
            concat(lit(f"{_VIOLATION_PREFIX}a row has {self.fault}: "), row_json)
        )


@dataclass(frozen=True)
class ValidationCounts:
    """The number of rows written and the number of violations of each rule."""

    rows: int
    faults: dict[str, int]


def required_rule(column: str) -> ValidationRule:
    """Return a rule that rejects nulls and empty strings in `column`. Spark's file readers ignore NOT NULL."""
    return ValidationRule(f"no {column}", col(column).cast("string") != "")


def enforce_required_column(df: DataFrame, column: str) -> DataFrame:
    """Wrap `column` so that evaluating it raises an error on a null or empty value."""
    rule = required_rule(column)
    return df.withColumn(
        column, when(rule.holds, col(column)).otherwise(rule.alarm(df.columns))
    )


def write_validated(
    df: DataFrame, rules: Sequence[ValidationRule], write: Callable[[DataFrame], None]
) -> ValidationCounts:
    """Call `write` on `df` while counting violations, and raise `RuleViolationError` if a tolerance is exceeded.

    `write` must not shuffle: Spark counts each row exactly once across task retries only in the final stage.
    It must also write to a staging location, because tolerances can be checked only after all rows are written.
    """
    flags = {
        f"_broken_{index}": ~coalesce(rule.holds, lit(False))
        for index, rule in enumerate(rules)
    }
    count_exprs = (
        count(
            when(col(flag), 1 if rule.tolerance else rule.alarm(df.columns).cast("int"))
        ).alias(flag)
        for flag, rule in zip(flags, rules)
    )
    observation = Observation()
    try:
        write(
            df.withColumns(flags)
            .observe(observation, count(lit(1)).alias("rows"), *count_exprs)
            .drop(*flags)
        )
    except (PySparkException, Py4JJavaError) as error:
        if violation_match := re.search(
            f"{_VIOLATION_PREFIX}(.*?)(?: SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise RuleViolationError(violation_match[1]) from error
        raise
    metrics = observation.get
    for flag, rule in zip(flags, rules):
        if metrics[flag] and metrics[flag] / metrics["rows"] > rule.tolerance:
            raise RuleViolationError(
                f"{metrics[flag]} of {metrics['rows']} rows have {rule.fault}; {rule.tolerance:.2%} may"
            )
    return ValidationCounts(
        metrics["rows"], {rule.fault: metrics[flag] for flag, rule in zip(flags, rules)}
    )
