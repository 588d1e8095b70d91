"""Month parameter parsing, and date and time helpers that are independent of the session time zone."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_set, concat, lit, size, when

from afterbell.functions import ColumnOrName, as_column

MIN_DATE = date(1600, 1, 1)
_MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"


def parse_month_start(month: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM string to the first day of that month; null for any other input."""
    month = as_column(month)
    return when(
        month.rlike(rf"\A{_MONTH_PATTERN}\z"),
        concat(month, lit("-01")).try_cast("date"),
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds. `timestamp_diff` would apply the session time zone."""
    seconds = (as_column(timestamp) - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("long")


def count_distinct_dates(condition: Column | None = None) -> Column:
    """Count the distinct trade dates in a group, optionally only for rows matching `condition`.

    The collected set is bounded by the number of calendar days. Unlike `count_distinct`, this
    needs no extra shuffle and works in streaming queries.
    """
    dates = (
        col("trade_date") if condition is None else when(condition, col("trade_date"))
    )
    return size(collect_set(dates)).cast("long")


def parse_month(month: str) -> date:
    """Parse a YYYY-MM argument to the first day of that month. Raise `ValueError` for any other input."""
    if not isinstance(month, str) or not re.fullmatch(_MONTH_PATTERN, month):
        raise ValueError(f"a month must be written YYYY-MM, not {month!r}")
    return date.fromisoformat(f"{month}-01")


@dataclass(frozen=True)
class MonthRange:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def parse(cls, start_month: str, end_month: str) -> "MonthRange":
        start = parse_month(start_month)
        end = parse_month(end_month)
        if end < start:
            raise ValueError(
                f"the end month {end_month} lies before the start month {start_month}"
            )
        return cls(start, end)

    def contains(self, date_col: ColumnOrName) -> Column:
        date_col = as_column(date_col)
        return (date_col >= self.start) & (date_col < self.end)
