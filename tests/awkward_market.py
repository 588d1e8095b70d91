"""A small, fully synthetic market dataset for testing edge cases and malformed input."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.queries.inputs import BENCHMARK
from afterbell.schemas import INPUT_TABLES

NAN = float("nan")
CALENDAR = [
    day
    for day in (date(2022, 6, 1) + timedelta(n) for n in range(1000))
    if day.weekday() < 5
]
# Just before daylight saving time starts in New York, which must not affect timezone-naive timestamps.
FIRST_REQUEST = datetime(2025, 3, 9, 1, 40)
# Backdate these runs to January and February to exercise the monthly jobs.
DAYS_EARLY = {10: 40, 11: 40, 12: 10, 13: 10}


def _series(rng: np.random.Generator, ticker: str, days: list[date]) -> list[list]:
    """Generate `daily_bars` rows from a random walk with a common market factor and occasional dividends."""
    market_returns = dict(
        zip(CALENDAR, np.random.default_rng(1).normal(0, 0.008, len(CALENDAR)))
    )
    rows = []
    close = rng.uniform(20, 300)
    adj_factor = 0.9
    for day in days:
        open_ = round(
            close * np.exp(market_returns.get(day, 0) + rng.normal(0.0005, 0.006)), 2
        )
        close = round(open_ * np.exp(rng.normal(-0.0003, 0.012)), 2)
        adj_factor *= 1.004 if rng.random() < 0.02 else 1
        high = max(open_, close) + 0.25
        low = min(open_, close) - 0.25
        volume = float(rng.integers(0, 50) * 100)
        rows.append(
            [ticker, day, open_, high, low, close, round(close * adj_factor, 4), volume]
        )
    return rows


def _with_ticker(rows: list[list], ticker: str) -> list[list]:
    return [[ticker, *row[1:]] for row in rows]


def _generate_bars(rng: np.random.Generator) -> list[list]:
    benchmark = _series(rng, BENCHMARK, CALENDAR[30:300] + CALENDAR[312:640])
    regular = [
        _series(
            rng, f"P{n}", [day for day in CALENDAR[20 * n : 670] if rng.random() > 0.03]
        )
        for n in range(9)
    ]

    invalid_bars = _series(rng, "0005", CALENDAR[100:670])
    for index, column, value in [
        (0, 5, 0.0),
        (9, 2, 0.0),
        (40, 5, 0.0),
        (41, 5, -3.0),
        (42, 2, -3.1),
        (42, 5, -3.2),
    ]:
        invalid_bars[index][column] = value
    invalid_bars[60][3], invalid_bars[70][7], invalid_bars[80][6] = 1.0, -5.0, 0.0
    split_bars = [
        [
            *row[:2],
            *(value / (4 if row[1] > CALENDAR[400] else 1) for value in row[2:7]),
            row[7],
        ]
        for row in regular[0]
    ]
    stale_bars = _series(rng, "STALE ", CALENDAR[350:670])
    for previous_row, row in zip(stale_bars, stale_bars[1:]):
        row[2] = previous_row[5]

    rename_chain = _series(rng, "Old", CALENDAR[:120])
    return [
        *benchmark,
        *(row for series in regular[1:] for row in series),
        *split_bars,
        *invalid_bars,
        *stale_bars,
        *[["FLAT", day, 5.0, 5.0, 5.0, 5.0, 5.0, 0.0] for day in CALENDAR[200:660]],
        *[["FLAT2", day, 5.0, 5.0, 5.0, 5.0, 5.0, 0.0] for day in CALENDAR[200:230]],
        *[["STEADY", day, 2.0, 4.0, 2.0, 4.0, 4.0, 100.0] for day in CALENDAR[300:400]],
        *[["NEVER", day, 0.0, 1.0, 0.0, 1.0, 1.0, 1.0] for day in CALENDAR[645:660]],
        *_series(rng, "SOLO", CALENDAR[660:661]),
        *_series(rng, "SLEEPER", CALENDAR[10:14] + CALENDAR[655:665]),
        *_series(rng, "SUNDAY", [day - timedelta(1) for day in CALENDAR[500:600]]),
        *_series(
            rng, "ANCIENT", [date(1999, 12, 30), date(1999, 12, 31), date(2000, 1, 3)]
        ),
        *rename_chain[:50],
        *_with_ticker(rename_chain[40:90], "ｚ wide"),
        *_with_ticker(rename_chain[80:], "😀 new"),
        *_with_ticker(rename_chain[:9] + rename_chain[111:112], "nine and one"),
        *(row for n in range(8) for row in _with_ticker(regular[3][:130], f"twin{n}")),
        *benchmark[:5] * 40,
    ]


def _generate_quote_feed(
    rng: np.random.Generator, bars: list[list]
) -> tuple[list[list], list[list]]:
    """Generate requests and their quotes, including refetches, corrections, gaps, duplicates and tied fetch times."""
    tickers = [BENCHMARK, "P1", "P2", "0005", "STALE ", "NEW", "007", "FLAT"]
    history = {
        ticker: [row for row in bars if row[0] == ticker][-45:] for ticker in tickers
    }
    history[BENCHMARK] = [
        row for row in bars if row[0] == BENCHMARK and row[1] >= CALENDAR[610]
    ]
    history.update(
        {ticker: _series(rng, ticker, CALENDAR[650:700]) for ticker in ("NEW", "007")}
    )
    month_ranges = [
        ("2024-11", "2025-02"),
        ("2024-12", "2025-01"),
        ("2020-01", "2025-04"),
    ] * 5 + [
        ("2025-01", "2025-01"),
        ("2025-02", "2024-11"),
        ("2024-13", "2025-01"),
        ("2024-11\n", "2025-01"),
        ("２０２４-11", "2025-01"),
        ("1899-12", "2025-01"),
        (None, "2025-01"),
        ("2024-1", "2025-01-01"),
    ]
    ticker_overrides = {
        3: None,
        4: [],
        5: ["P1", None, "", "P1", "p2", " P2"],
        6: ["__import__('os')", "UNHEARD", "NEW"],
    }
    requests, quotes = [], []
    for run, (start, end) in enumerate(month_ranges):
        run_id = (run - 2) * 3_000_000_000
        requested_tickers = [str(name) for name in rng.choice(tickers[:-1], 4)]
        requested_at = FIRST_REQUEST + timedelta(
            minutes=17 * (run // 2), days=-DAYS_EARLY.get(run, 0)
        )
        fetched_at = requested_at + timedelta(
            seconds=[-0.5, 1800.999, 1801, 1801, 90_000][run % 5]
        )
        if run != 9:
            requests.append(
                [
                    run_id,
                    requested_at,
                    ticker_overrides.get(run, requested_tickers),
                    start,
                    end,
                ]
            )
        for ticker in dict.fromkeys([*requested_tickers, "FLAT"] if run != 7 else []):
            for row in history[ticker]:
                quote = [run_id, *row, fetched_at]
                if rng.random() < 0.15:
                    column = rng.integers(3, 9)
                    corrupt_values = [
                        None,
                        NAN,
                        0.0,
                        -1.0,
                        quote[column] * 1.06,
                        quote[column] * 0.9,
                    ]
                    quote[column] = corrupt_values[rng.integers(len(corrupt_values))]
                quotes += [quote] * rng.choice([0, 1, 1, 1, 1, 3])
    return requests, quotes


def _generate_instrument_records(requests: list[list]) -> list[list]:
    payloads = [
        json.dumps({"shortName": 'Fund, "A" \\ B ', "country": "Veloria"}),
        json.dumps({"shortName": 'Fund, "A" \\ B ', "country": "Veloria"}),
        json.dumps({"shortName": "Two\r\nlines\té😀", "country": ""}),
        json.dumps(
            {
                "shortName": " #lead",
                "listing": {"country": "Nested"},
                "Country": "Capital",
            }
        ),
        json.dumps({"shortName": "", "country": "Zhenlu"}),
        json.dumps({"shortName": None, "country": None}),
        "{}",
        None,
        '{"shortName": "Cut off", "country": "Zhen',
        '{"shortName": "Trailing"} junk',
        '[{"shortName": "In a list"}]',
        "{'shortName': 'Single quotes'}",
        "Too many requests",
    ]
    tickers = [
        BENCHMARK,
        "P1",
        "P2",
        "0005",
        "STALE ",
        "NEW",
        "007",
        "FLAT",
        "P4",
        "P5",
        "P6",
        "P7",
        "ONLY HERE",
    ]
    rows = [
        [run_id, ticker, requested_at, payloads[(run + offset) % len(payloads)]]
        for run, (run_id, requested_at, *_) in enumerate(requests)
        for offset, ticker in enumerate(tickers)
        if (run + 2 * offset) % 7
    ]
    return rows + rows[:30]


def _to_line_rows(files: list[list[str | None]]) -> list[list]:
    return [
        [run, line_number, text]
        for run, lines in enumerate(files)
        for line_number, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_bar_lines() -> list[list]:
    header = "Ticker,Date,Adj Close,Close,High,Low,Open,Volume"
    valid_line = "0005,2024-02-29,1,2.,.5,-4,+5e-1,1.25E+06"
    edge_case_lines = [
        valid_line.replace(old, new)
        for old, new in [
            ("0005", ""),
            ("0005", '""'),
            ("0005", '" A,""B"" "'),
            ("0005", 'stray"quote'),
            ("0005", '"open'),
            ("2024-02-29", "2023-02-29"),
            ("2024-02-29", "2024-2-29"),
            ("2024-02-29", "0000-01-01"),
            ("2024-02-29", "2024-02-29T00:00"),
            ("2024-02-29", '"1500-03-01"'),
            *(
                ("-4", text)
                for text in [
                    "",
                    " 4",
                    "4d",
                    "nan",
                    "Infinity",
                    "1e999",
                    "0x10",
                    '"1,000"',
                    '"4"',
                    "٤",
                    ".",
                ]
            ),
        ]
    ]
    return _to_line_rows(
        [
            [
                header,
                valid_line,
                valid_line,
                "",
                header,
                valid_line + ",",
                valid_line[:20],
                *edge_case_lines,
            ],
            [
                'Volume,"Open",Low,High,Close,Adj Close,Date,Ticker',
                "1,2,3,4,5,6,2025-01-02,^X",
                valid_line,
            ],
            [header.replace("Low", "High"), valid_line],
            [header + ",Extra", valid_line + ",1"],
            [None, header, valid_line],
            [header],
        ]
    )


def _generate_instrument_lines() -> list[list]:
    body = [
        "007, padded  name ,Côte",
        '"A,B","Say ""hi""",',
        'X,back\\slash\\,""',
        'X,"ends with \\",Y',
        ",Nameless,Y",
        '"",Nameless,Y',
        " ,Space,Y",
        'X,stray"quote,Y',
        'X,"closed"early,Y',
        'X,"never closed,Y',
        "X,two",
        "X,four,Y,",
        "",
        "Ticker,Name,Country",
        "007, padded  name ,Côte",
    ]
    return _to_line_rows(
        [
            ["Ticker,Name,Country", *body],
            ["Ticker,Country,Name", *body],
            ['"Ticker",Name,Country', *body],
            [None, *body],
        ]
    )


def tables() -> dict[str, list[list]]:
    rng = np.random.default_rng(0)
    bars = _generate_bars(rng)
    requests, quotes = _generate_quote_feed(rng, bars)
    values = [
        [1.0, None, 0.0],
        [2.0, 2.0, 2.0],
        [0.5, 0.5, -1.0],
        [1.5, 1.5, 1.5],
        [1.4, NAN, 1.4],
        [10.0, 10.0, 0.0],
    ]
    frame = [1, CALENDAR[0], ["0005", " a,b", 'q"'], *values]
    stacked_keys = [
        [None, "ORPHAN"],
        [CALENDAR[1], ""],
        [None, "A"],
        [None, "B"],
        [CALENDAR[0], ""],
        [None, "A"],
    ]
    countries = [
        "Veloria",
        "Veloria",
        "Veloria",
        "Zhenlu",
        "Zhenlu",
        "Veloria ",
        None,
        "Pell Atoll",
    ]
    return {
        "run_downloads": [[1, FIRST_REQUEST + timedelta(days=2)]] * 2,
        "daily_bars": [bars[index] for index in rng.permutation(len(bars))],
        "instruments": [
            *([f"P{n}", f"Plain {n}", country] for n, country in enumerate(countries)),
            *[
                ["0005", ' Odd, "name" \\', "Zhenlu"],
                ["FLAT", None, "Flatland"],
                ["STEADY", "", "Steadia"],
            ]
            * 2,
            *(
                [ticker, ticker, "Veloria"]
                for ticker in (
                    "STALE ",
                    "SLEEPER",
                    "SUNDAY",
                    "SOLO",
                    "NEVER",
                    "NO BARS",
                    "p1",
                )
            ),
        ],
        "market_regions": [
            ["Veloria", "North", "developed"],
            ["Zhenlu", "East", "emerging"],
            ["Flatland", "Plains", "developed"],
            ["Steadia", "East", "developed"],
            ["Nowhere", "South", "emerging"],
        ],
        "run_requests": requests,
        "quote_feed": quotes,
        "instrument_records": _generate_instrument_records(requests),
        "fallback_countries": [
            [name, "Kept"]
            for name in (BENCHMARK, "P1", "P2", "P6", "NEW", "UNHEARD", "stale ")
        ],
        "quote_frames": [
            frame,
            frame,
            [2, *frame[1:]],
            [3, *frame[1:-1], None],
            [4, CALENDAR[0], [], *[[]] * 6],
        ],
        "stacked_quotes": [
            [
                run,
                step * (index - 2),
                day,
                ticker,
                *[None if day else 1.5] * 5,
                NAN if ticker == "B" else 7.0,
            ]
            for run, step in enumerate([1, 40_000, 500_000_000])
            for index, (day, ticker) in enumerate(stacked_keys)
        ],
        "bar_csv_lines": _generate_bar_lines(),
        "instrument_csv_lines": _generate_instrument_lines(),
    }


def to_arrow_table(name: str, rows: list) -> pa.Table:
    """Convert an input table's rows to Arrow, which keeps NaN distinct from null. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_market_data(data_dir: Path, rows_by_table: dict[str, list]) -> Path:
    """Write every input table to `data_dir` as Parquet. Tables without rows are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return data_dir
