"""Parse and validate staged CSV lines, given as rows of `run_id`, `line_no` and `line_text`.

Every line except a valid header appears exactly once in the output, either with typed fields and a
null `reason`, or with its rejection reason. Lines are validated independently, so files can be of
any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    transform,
    when,
)

from afterbell.functions.text import (
    are_decimals,
    blank_to_null,
    parse_csv_fields,
    parse_iso_date,
)
from afterbell.schemas import BAR_VALUE_COLUMNS, PUBLISHED_INSTRUMENT_NAMES
from afterbell.sources.scratch import broadcast_if_small

# Maps each column to its header name in a bar file.
BAR_HEADER = {
    "ticker": "Ticker",
    "trade_date": "Date",
    "adj_close": "Adj Close",
    "close_price": "Close",
    "high_price": "High",
    "low_price": "Low",
    "open_price": "Open",
    "volume": "Volume",
}
INSTRUMENT_HEADER = ",".join(PUBLISHED_INSTRUMENT_NAMES.values())
LINE_COLUMNS = ("run_id", "line_no", "line_text")


def _parse_data_lines(
    lines: DataFrame, field_indices: Column, allow_stray_quotes: bool
) -> DataFrame:
    """Split lines into `fields` and add `slots`, the index of each column in the file's header.

    `field_indices` is evaluated on the header line and is null if the header is invalid.
    """
    headers_df = (
        lines.filter(col("line_no") == 1)
        .select("run_id", field_indices.alias("slots"))
        .dropna()
    )
    joined_df = lines.join(broadcast_if_small(headers_df), "run_id", "left")
    body_df = joined_df.filter((col("line_no") != 1) | col("slots").isNull())
    # Wrapping the parse in explode() stops the optimizer from inlining it into every field reference.
    return body_df.withColumn(
        "fields", explode(array(parse_csv_fields("line_text", allow_stray_quotes)))
    )


def _get_field(index: int) -> Column:
    return get("fields", col("slots")[index])


def _structural_error(columns: Sequence[str]) -> Column:
    return (
        when(col("slots").isNull(), "bad_header")
        .when(col("line_text") == "", "blank_line")
        .when(col("fields").isNull(), "broken_quotes")
        .when(array_size("fields") != len(columns), "wrong_field_count")
        .when(col("ticker").isNull(), "missing_ticker")
    )


def judge_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate bar files. The header must list each of the eight columns once, in any order."""
    names = list(BAR_HEADER.values())
    header = parse_csv_fields("line_text", allow_stray_quotes=True)
    positions = transform(
        lit(names), lambda name: (array_position(header, name) - 1).cast("int")
    )
    field_indices = when(sort_array(header) == lit(sorted(names)), positions)

    raw_fields = {name: _get_field(index) for index, name in enumerate(BAR_HEADER)}
    typed_cols = {
        "ticker": blank_to_null(raw_fields["ticker"]),
        "trade_date": parse_iso_date(raw_fields["trade_date"]),
        **{name: raw_fields[name].try_cast("double") for name in BAR_VALUE_COLUMNS},
    }
    are_finite = greatest(*(F.abs(name) for name in BAR_VALUE_COLUMNS)) < float("inf")
    reason = (
        _structural_error(names)
        .when(col("trade_date").isNull(), "bad_date")
        .when(
            ~(
                are_decimals([raw_fields[name] for name in BAR_VALUE_COLUMNS])
                & are_finite
            ),
            "bad_number",
        )
    )
    parsed_df = _parse_data_lines(
        lines, field_indices, allow_stray_quotes=True
    ).withColumns(typed_cols)
    return parsed_df.select(*LINE_COLUMNS, *BAR_HEADER, reason.alias("reason"))


def judge_instrument_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate instrument files. The header must match `INSTRUMENT_HEADER` exactly."""
    names = list(PUBLISHED_INSTRUMENT_NAMES)
    field_indices = when(
        col("line_text") == INSTRUMENT_HEADER, lit(list(range(len(names))))
    )
    typed_cols = {
        name: blank_to_null(_get_field(index)) for index, name in enumerate(names)
    }
    parsed_df = _parse_data_lines(
        lines, field_indices, allow_stray_quotes=False
    ).withColumns(typed_cols)
    return parsed_df.select(
        *LINE_COLUMNS, *names, _structural_error(names).alias("reason")
    )
