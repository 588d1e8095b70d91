"""Returns expressed as gross ratios: 1.01 is a gain of one percent."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, ln, try_divide, when

from afterbell.functions import ColumnOrName, as_column


def intraday_ratio(
    open_price: ColumnOrName = "open_price", close_price: ColumnOrName = "close_price"
) -> Column:
    """Compute the open-to-close gross return; null if the open is zero."""
    return try_divide(close_price, open_price)


def overnight_ratio(
    open_price: ColumnOrName = "open_price",
    previous_close: ColumnOrName = "previous_close",
) -> Column:
    """Compute the close-to-open gross return; null if the previous close is zero or null."""
    return try_divide(open_price, previous_close)


def gain_flag(ratio: ColumnOrName) -> Column:
    """Return 1 for a gain or no change, and 0 for a loss or a null ratio."""
    return when(as_column(ratio) >= 1, 1).otherwise(0)


def compound(ratio: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Compute the product of the positive ratios in a group or window; null if there are none.

    Summing logarithms skips the zero and negative ratios caused by bad prices, which would
    otherwise zero out the rest of the series or flip its sign.
    """
    log_sum = F.sum(ln(ratio))
    return exp(log_sum if window is None else log_sum.over(window))
