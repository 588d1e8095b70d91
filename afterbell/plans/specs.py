"""Specs for the tables that the batch jobs maintain."""

from afterbell.schemas import BAR_VALUES_DDL
from afterbell.sources.layout import TableSpec

PUBLISHED_KEY = ("Ticker", "Date")

_BAR = "Ticker string, Date date, Adj_Close double, Close double, High double, Low double, Open double, Volume double"
_INSTRUMENT = "Ticker string, Name string, Country string"
_RETURN = "Date date, IntradReturn double, OvernigtReturn double, IntradReturnCumul double, OvernigtReturnCumul double"

BARS = TableSpec("bars", _BAR, PUBLISHED_KEY, "Date", series="Ticker")
INSTRUMENTS = TableSpec("instruments", _INSTRUMENT, ("Ticker",), series="Ticker")
# The window functions leave returns partitioned by ticker and sorted by date, so writing them needs no extra shuffle.
RETURNS = TableSpec(
    "returns",
    f"{_INSTRUMENT}, {_RETURN}, IntradReturnPositive int, OvernigtReturnPositive int",
    date_column="Date",
    series="Ticker",
)
DATED_RETURNS = TableSpec(
    "dated_returns",
    f"Ticker string, {_RETURN}, revised_on date",
    date_column="Date",
    series="Ticker",
)
# State for incremental updates: the tickers selected by a refresh, each ticker's values at its last bar of each month,
# the names and countries on the return rows, and the date from which each ticker's returns are stale.
SELECTION = TableSpec("selection", "ticker string, start_date date")
MONTH_ENDS = TableSpec(
    "month_ends",
    "ticker string, month_start date, trade_date date, close_price double, intraday_cumul double, "
    "overnight_cumul double",
    date_column="month_start",
    series="ticker",
)
RETURN_LABELS = TableSpec("return_labels", _INSTRUMENT)
STALE_RETURNS = TableSpec("stale_returns", "ticker string, since date")
RUN_RETURNS = TableSpec(
    "run_returns",
    f"run_id bigint, Ticker string, {_RETURN}, requested_at timestamp_ntz",
    ("run_id", *PUBLISHED_KEY),
    "requested_at",
)

# Staged files may contain any number of duplicate lines; clustering by line number spreads them out to avoid skew.
STAGED_BARS = TableSpec(
    "staged_bars",
    f"run_id bigint, {_BAR}, line_no int",
    (*PUBLISHED_KEY, "run_id", "line_no"),
    "Date",
)
STAGED_INSTRUMENTS = TableSpec("staged_instruments", f"run_id bigint, {_INSTRUMENT}")
_REJECT = "run_id bigint, line_no int, line_text string, reason string"
REJECTED_BAR_LINES = TableSpec("rejected_bar_lines", _REJECT)
REJECTED_INSTRUMENT_LINES = TableSpec("rejected_instrument_lines", _REJECT)

# Input and change logs of the latest merge.
DELIVERED_BARS = TableSpec("delivered_bars", _BAR, PUBLISHED_KEY, series="Ticker")
BAR_CHANGES = TableSpec(
    "bar_changes",
    f"ticker string, trade_date date, {BAR_VALUES_DDL}, merge_action string",
)
# A bucketed delivery is compared and merged per bucket, so its intermediate change log is bucketed too.
DELIVERED_CHANGES = TableSpec("delivered_changes", BAR_CHANGES.columns, series="ticker")
INSTRUMENT_CHANGES = TableSpec(
    "instrument_changes",
    "ticker string, short_name string, country string, merge_action string",
)
RESTATED_RETURNS = TableSpec(
    "restated_returns",
    "ticker string, trade_date date, old_intraday double, new_intraday double, old_overnight double, "
    "new_overnight double",
)

INSTRUMENT_HISTORY = TableSpec(
    "instrument_history",
    "ticker string, version_no int, short_name string, country string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, record_count bigint",
)
QUARANTINED_BARS = TableSpec(
    "quarantined_bars",
    f"ticker string, trade_date date, {BAR_VALUES_DDL}, broken_rules array<string>",
)
ADJUSTED_BARS = TableSpec(
    "adjusted_bars",
    "group_ticker string, trade_date date, source_ticker string, open_price double, high_price double, "
    "low_price double, close_price double, volume double, split_factor double, dividend_factor double",
    date_column="trade_date",
    series="group_ticker",
)
DASHBOARD_EXTRACT = TableSpec(
    "dashboard_extract",
    "ticker string, month_start date, component string, short_name string, country string, as_of_date date, "
    "cumulative double",
)
