"""Statistical aggregates that return null for degenerate series instead of an error or floating-point noise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from afterbell.functions import ColumnOrName, as_column
from afterbell.schemas import TRADING_DAYS_PER_YEAR


def zero_if_below(value: ColumnOrName, tolerance: float) -> Column:
    """Set values below `tolerance` in magnitude to zero, so that rounding error cannot affect sign checks."""
    value = as_column(value)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def exceeds(value: Column, other: Column) -> Column:
    """Check whether one growth factor exceeds another by more than rounding error."""
    return F.round(value - other, 9) > 0


def annualise_volatility(daily_stddev: Column) -> Column:
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def varies(value: ColumnOrName) -> Column:
    """Check whether a series is non-constant. The computed variance of a constant series may not be exactly zero."""
    return F.min(value) < F.max(value)


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Compute the least-squares slope of y on x; null if x is constant."""
    return when(varies(x), try_divide(covar_pop(x, y), var_pop(x)))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation; null if either series is constant."""
    raw_corr = try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))
    return when(varies(x) & varies(y) & raw_corr.isNotNull(), clip(raw_corr, -1.0, 1.0))
