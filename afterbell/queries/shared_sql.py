"""SQL fragments shared by the reference SQL of multiple queries."""

from afterbell.queries.inputs import END_MONTH, START_MONTH
from afterbell.schemas import BAR_VALUE_COLUMNS

VALUE_COLUMNS = ", ".join(BAR_VALUE_COLUMNS)
IS_COMPLETE = (
    "("
    + " AND ".join(f"coalesce(NOT isnan({name}), false)" for name in BAR_VALUE_COLUMNS)
    + ")"
)
IN_MONTHS = (
    f"trade_date >= DATE '{START_MONTH}-01' AND trade_date < DATE '{END_MONTH}-01'"
)
TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
LATEST_FIRST = "ORDER BY fetched_at DESC, run_id DESC"
PUBLISHED_VALUE_COLUMNS = (
    'adj_close AS Adj_Close, close_price AS "Close", high_price AS High, low_price AS Low, open_price AS "Open", '
    "volume AS Volume"
)


def returns_sql(bars_sql: str, partition_by: str = "ticker") -> str:
    """Build the `bars`, `ratios`, `return_rows`, `compounded`, `finals` and `days` CTEs from a bars query."""
    return f"""
bars AS ({bars_sql}),
ratios AS (
    SELECT *, lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close,
           close_price / nullif(open_price, 0) AS intraday,
           open_price / nullif(lag(close_price) OVER w, 0) AS overnight
    FROM bars WINDOW w AS (PARTITION BY {partition_by} ORDER BY trade_date)),
return_rows AS (SELECT * FROM ratios WHERE previous_close <> 0),
compounded AS (
    SELECT *, product(intraday) FILTER (intraday > 0) OVER w AS intraday_cumul,
           product(overnight) FILTER (overnight > 0) OVER w AS overnight_cumul
    FROM return_rows WINDOW w AS (PARTITION BY {partition_by} ORDER BY trade_date)),
finals AS (
    SELECT ticker, count(*) AS day_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
           product(intraday) FILTER (intraday > 0) AS intraday_cumul,
           product(overnight) FILTER (overnight > 0) AS overnight_cumul
    FROM return_rows GROUP BY ticker),
days AS (SELECT * FROM ratios WHERE intraday > 0 AND overnight > 0)"""


WITH_STORED = f"""
WITH {returns_sql("SELECT DISTINCT * FROM daily_bars")},
parts AS (
    SELECT ticker, trade_date, 'intraday' AS component, intraday AS ratio FROM days
    UNION ALL SELECT ticker, trade_date, 'overnight', overnight FROM days),
return_parts AS (
    SELECT ticker, trade_date, 'intraday' AS component, intraday AS ratio FROM return_rows
    UNION ALL SELECT ticker, trade_date, 'overnight', overnight FROM return_rows),
names AS (SELECT DISTINCT * FROM instruments),
countries AS (SELECT ticker, country FROM names WHERE country IS NOT NULL),
places AS (SELECT ticker, region_name, market_class FROM names JOIN market_regions USING (country))"""

RETURN_TABLE = """
SELECT ticker AS Ticker, short_name AS Name, country AS Country, trade_date AS "Date",
       intraday AS IntradReturn, overnight AS OvernigtReturn,
       intraday_cumul AS IntradReturnCumul, overnight_cumul AS OvernigtReturnCumul,
       if(intraday >= 1, 1, 0) AS IntradReturnPositive, if(overnight >= 1, 1, 0) AS OvernigtReturnPositive
FROM compounded LEFT JOIN names USING (ticker)"""

CURRENT_BARS = f"""
SELECT * FROM quote_feed WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date {LATEST_FIRST}) = 1"""

REQUESTED_TICKERS = """
SELECT DISTINCT ticker FROM (SELECT unnest(tickers) AS ticker FROM run_requests) WHERE ticker <> ''"""

REQUESTED_BARS = f"SELECT * FROM ({CURRENT_BARS}) WHERE ticker IN ({REQUESTED_TICKERS}) AND {IN_MONTHS}"

PARSED_RECORDS = """
SELECT ticker, fetched_at, run_id, info ->> 'shortName' AS short_name, info ->> 'country' AS country,
       info IS NOT NULL AS readable
FROM (
    SELECT DISTINCT *,
           CASE WHEN json_valid(info_json) AND regexp_matches(info_json, '^\\s*\\{') THEN info_json END AS info
    FROM instrument_records)"""

LATEST_RECORDS = f"SELECT * FROM ({PARSED_RECORDS}) QUALIFY row_number() OVER (PARTITION BY ticker {LATEST_FIRST}) = 1"

INSTRUMENT_DIMENSION = f"""
SELECT ticker, nullif(short_name, '') AS short_name, nullif(coalesce(answer.country, kept.country), '') AS country
FROM ({REQUESTED_TICKERS}) LEFT JOIN ({LATEST_RECORDS}) answer USING (ticker)
LEFT JOIN fallback_countries kept USING (ticker)"""

UNPIVOTED_FRAMES = """
SELECT DISTINCT run_id, tickers[slot] AS ticker, trade_date, open_prices[slot] AS open_price,
       high_prices[slot] AS high_price, low_prices[slot] AS low_price, close_prices[slot] AS close_price,
       adj_closes[slot] AS adj_close, volumes[slot] AS volume
FROM (SELECT *, generate_subscripts(tickers, 1) AS slot FROM quote_frames)"""

FILLED_STACKED_ROWS = """
SELECT * REPLACE (last_value(trade_date IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY row_no) AS trade_date),
       trade_date AS own_date
FROM stacked_quotes"""


def parse_month_sql(expr: str) -> str:
    """Build SQL that parses a strict YYYY-MM string to the first day of the month, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN CAST({expr} || '-01' AS DATE) END"


def snap_to_zero_sql(expr: str, tolerance: float) -> str:
    """Build SQL that replaces `expr` with 0 when its absolute value is below `tolerance`."""
    return f"if(abs({expr}) < {tolerance}, 0, {expr})"


def correlation_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, which is null if either series is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
