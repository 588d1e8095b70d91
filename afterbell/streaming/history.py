"""Stateful streaming operators that track each ticker's current bars.

A late or corrected bar changes the return of the next bar, which may have arrived long ago. Spark's
state store therefore keeps opens and closes keyed by ticker and period, one entry per date, and a micro-batch
loads only the affected periods, regardless of history length. Python upserts the bars into the state and emits
either a change log or one summary per period.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    sequence,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from afterbell.functions.dates import epoch_micros
from afterbell.operators.quotes import filter_complete_quotes

PERIOD_DAYS = 512

_PRICE_FIELDS = [("open_price", "<f8"), ("close_price", "<f8")]
_BAR_DTYPE = np.dtype(
    [("day", "<i4"), ("fetched", "<i8"), ("run_id", "<i8"), *_PRICE_FIELDS]
)
_LAGGED_BAR_DTYPE = np.dtype(
    [("day", "<i4"), *_PRICE_FIELDS, ("previous_day", "<f8"), ("previous_close", "<f8")]
)
_REVISION_SCHEMA = "day int, open_price double, close_price double, previous_day double, previous_close double, weight int"
_SUMMARY_FIELDS = "day open_price close_price last_close day_count last_day intraday_cumul overnight_cumul".split()
_CHUNK_ROWS = 50_000

type Report = Callable[[int, np.ndarray, np.ndarray], dict[str, np.ndarray | list]]


def _get_latest_bars(bars: np.ndarray) -> np.ndarray:
    """Return the most recently fetched bar for each date, sorted by date."""
    bars = bars[np.lexsort((bars["run_id"], bars["fetched"], bars["day"]))]
    return bars[np.append(bars["day"][1:] != bars["day"][:-1], True)]


def period_of(day: Column) -> Column:
    """Return the period index for a date given as days since the Unix epoch."""
    return floor(day / PERIOD_DAYS).cast("int")


def _pack_quotes_by_period(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk of quotes to one row per ticker and period to avoid hot keys after the shuffle."""

    def pack_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        quotes = pa.concat_batches(chunk)
        tickers, periods = (
            quotes[name].dictionary_encode() for name in ("ticker", "period")
        )
        group_ids = (
            tickers.indices.to_numpy().astype(np.int64) * len(periods.dictionary)
            + periods.indices.to_numpy()
        )
        bars = np.empty(len(quotes), _BAR_DTYPE)
        for name in _BAR_DTYPE.names:
            bars[name] = quotes[name].to_numpy()
        order = np.lexsort((bars["run_id"], bars["fetched"], bars["day"], group_ids))
        latest_idx = order[
            np.append(
                (np.diff(group_ids[order]) != 0) | (np.diff(bars["day"][order]) != 0),
                True,
            )
        ]
        group_starts = np.flatnonzero(np.diff(group_ids[latest_idx], prepend=-1))
        offsets = (
            np.append(group_starts, len(latest_idx)) * _BAR_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(bars[latest_idx].tobytes()),
        ]
        keys = quotes.select(["ticker", "period"]).take(latest_idx[group_starts])
        return keys.append_column(
            "bars", pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
        )

    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        if (num_rows := num_rows + len(batch)) >= _CHUNK_ROWS:
            yield pack_chunk(chunk)
            chunk, num_rows = [], 0
    if num_rows:
        yield pack_chunk(chunk)


def _with_previous_close(bars: np.ndarray) -> np.ndarray:
    """Return each bar with the previous bar's date and close."""
    lagged = np.empty(len(bars), _LAGGED_BAR_DTYPE)
    for name in ("day", "open_price", "close_price"):
        lagged[name] = bars[name]
    lagged["previous_day"], lagged["previous_close"] = (
        np.append(np.nan, bars[n])[:-1] for n in ("day", "close_price")
    )
    return lagged


def _diff_period_bars(
    first_day: int, before: np.ndarray, after: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a period's retracted and added rows. Dates are never deleted, so each one in `before` is in `after`."""
    before = _with_previous_close(before)
    after = _with_previous_close(after)
    match_idx = np.searchsorted(after["day"], before["day"])
    bytes_dtype = f"V{_LAGGED_BAR_DTYPE.itemsize}"
    is_unchanged = before.view(bytes_dtype) == after.view(bytes_dtype)[match_idx]
    retracted = before[~is_unchanged]
    added = np.delete(after, match_idx[is_unchanged])
    changes = np.concatenate([retracted, added])
    weights = np.repeat(np.int32([-1, 1]), [len(retracted), len(added)])
    in_period = changes["day"] >= first_day
    return {
        **{name: changes[name][in_period] for name in _LAGGED_BAR_DTYPE.names},
        "weight": weights[in_period],
    }


def _product_of_ratios(numerators: np.ndarray, denominators: np.ndarray) -> float:
    """Return the product of the positive ratios, or NaN if there are none. Mirrors `ratios.compound`."""
    ratios = numerators[denominators != 0] / denominators[denominators != 0]
    return np.exp(np.log(ratios[ratios > 0]).sum()) if (ratios > 0).any() else np.nan


def _summarize_period(
    first_day: int, before: np.ndarray, bars: np.ndarray
) -> dict[str, list]:
    """Return the `_SUMMARY_FIELDS` values as one list, since per-column overhead exceeds the cost of computing them."""
    has_return = bars["close_price"][:-1] != 0
    first_bar = bars[0]
    previous_bars = bars[:-1][has_return]
    return_bars = bars[1:][has_return]
    metrics = [
        first_bar["day"],
        first_bar["open_price"],
        first_bar["close_price"],
        bars["close_price"][-1],
    ]
    metrics += [
        len(return_bars),
        return_bars["day"][-1] if len(return_bars) else np.nan,
    ]
    metrics.append(
        _product_of_ratios(return_bars["close_price"], return_bars["open_price"])
    )
    metrics.append(
        _product_of_ratios(return_bars["open_price"], previous_bars["close_price"])
    )
    return {
        "figures": [[None if np.isnan(metric) else float(metric) for metric in metrics]]
    }


def _update_period_state(
    report_fn: Report,
    key: tuple[str, int],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Upsert a micro-batch's bars into a period's state and emit at least one row.

    A worker only flushes state along with output rows. Periods with no output therefore emit a filler row;
    otherwise the worker would buffer the state of every period affected by a repeated download.
    """
    before = after = np.frombuffer(state.get[0] if state.exists else b"", _BAR_DTYPE)
    for batch in batches:
        after = _get_latest_bars(
            np.frombuffer(b"".join([after.tobytes(), *batch["bars"]]), _BAR_DTYPE)
        )
    if after.tobytes() != before.tobytes():
        state.update((after.tobytes(),))
        rows = pd.DataFrame(
            {
                "ticker": key[0],
                **report_fn(key[1] * PERIOD_DAYS, before, after),
                "is_filler": False,
            }
        )
        if len(rows):
            yield rows
            return
    yield pd.DataFrame(
        {
            "ticker": key[0],
            **report_fn(after["day"][0], after[:0], after[:1]),
            "is_filler": True,
        }
    )


def _track_bar_history(
    quotes: DataFrame, report_fn: Report, schema: str, lookback_days: int = 0
) -> DataFrame:
    """Maintain bar history in streaming state, keyed by ticker and period.

    `report_fn` maps a period's first day and its bars before and after a micro-batch to output columns.
    Each period also stores the preceding `lookback_days` of bars, so its first bar can have a previous close.
    """

    def update_state(
        key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_period_state(report_fn, key, batches, state)

    numeric_quotes = filter_complete_quotes(quotes).select(
        "ticker",
        unix_date("trade_date").alias("day"),
        epoch_micros("fetched_at").alias("fetched"),
        "run_id",
        "open_price",
        "close_price",
    )
    periods = sequence(period_of(col("day")), period_of(col("day") + lookback_days))
    output_schema = f"ticker string, {schema}, is_filler boolean"
    return (
        numeric_quotes.withColumn("period", explode(periods))
        .mapInArrow(_pack_quotes_by_period, "ticker string, period int, bars binary")
        .groupBy("ticker", "period")
        .applyInPandasWithState(
            update_state,
            output_schema,
            "bars binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where(~col("is_filler"))
        .drop("is_filler")
    )


def _convert_days_to_dates(df: DataFrame, **day_columns: str) -> DataFrame:
    date_columns = {
        name: date_from_unix_date(col(day_col).cast("int"))
        for name, day_col in day_columns.items()
    }
    return df.withColumns(date_columns).drop(*day_columns.values())


def track_bar_revisions(quotes: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Return a change log of current bars, each with its `previous_date` and `previous_close`.

    Superseded rows are retracted with `weight` -1; new rows have +1. The previous bar
    may be missing if it is more than `lookback_days` old.
    """
    revisions = _track_bar_history(
        quotes, _diff_period_bars, _REVISION_SCHEMA, lookback_days
    )
    return _convert_days_to_dates(
        revisions, trade_date="day", previous_date="previous_day"
    )


def track_revised_periods(quotes: DataFrame) -> DataFrame:
    """Emit one summary row for each ticker and period changed by a micro-batch, regardless of its bar count.

    Each row contains the `period_start`, the period's first bar, its `last_close`, and aggregates over the
    return rows after that first bar.
    """
    metrics = (
        col("figures")[index].alias(name) for index, name in enumerate(_SUMMARY_FIELDS)
    )
    summaries = _track_bar_history(
        quotes, _summarize_period, "figures array<double>"
    ).select("ticker", *metrics)
    typed_summaries = summaries.withColumn("day_count", col("day_count").cast("long"))
    periods = _convert_days_to_dates(
        typed_summaries, trade_date="day", last_date="last_day"
    )
    return periods.withColumn(
        "period_start",
        date_from_unix_date(period_of(unix_date("trade_date")) * PERIOD_DAYS),
    )
