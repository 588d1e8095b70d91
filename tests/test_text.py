"""Test strict CSV and JSON parsing. All malformed inputs are synthetic."""

import csv
import io
import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from afterbell.functions.text import parse_csv_fields, parse_json_strings
from afterbell.operators.staged_lines import judge_bar_lines
from tests.helpers import collect_sorted_rows


def evaluate(spark, texts, expression) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return [
        row[1] for row in df.select("number", expression).orderBy("number").collect()
    ]


FIELD = st.text(st.sampled_from(list('ab ,"\\#\té😀\u2028')), max_size=6)


@given(
    st.lists(st.lists(FIELD, min_size=2, max_size=5), min_size=20, max_size=40),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_parse_csv_fields_round_trips_stdlib_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, buffer.getvalue().split("\n")[:-1], parse_csv_fields("text"))
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open,b', '"a"b,c', 'a,"b""', 'a"b,c']
    assert evaluate(spark, lines, parse_csv_fields("text")) == [None] * 4
    assert evaluate(
        spark, lines, parse_csv_fields("text", allow_stray_quotes=True)
    ) == [None, None, None, ['a"b', "c"]]


def test_parse_csv_fields_does_not_truncate_long_lines(spark):
    lines = ['"' + 'x""' * 50_000 + '",end', '"a",' * 50_000 + "end"]
    assert evaluate(spark, lines, size(parse_csv_fields("text"))) == [2, 50_001]


def test_parse_json_strings_requires_a_single_valid_object(spark):
    invalid_inputs = [
        None,
        "",
        "null",
        '"name"',
        '[{"name": "a"}]',
        '{"name": "a"',
        '{"name": "a"} junk',
        '{"name": "a"}{}',
        '{"name": "a"},{"_seal": "1"}]',
        "{'name': 'a'}",
        '{"name": "a",}',
        '{"name": "raw tab, no closing quote\t, "x": {}}',
        '{"name": "a", "x": NaN}',
        '{"name": "a", "x": "bad \\q escape"}',
    ]
    assert evaluate(spark, invalid_inputs, parse_json_strings("text", ["name"])) == [
        None
    ] * len(invalid_inputs)


def test_parse_json_strings_matches_only_top_level_keys_case_sensitively(spark):
    texts = [
        ' {"Name": "no", "in": {"name": "no", "name": "twice"}}\n',
        json.dumps({"pad": "x" * 100_000, "name": "é😀"}),
    ]
    assert [
        tuple(row)
        for row in evaluate(spark, texts, parse_json_strings("text", ["name"]))
    ] == [(None,), ("é😀",)]


def test_bar_lines_are_parsed_or_assigned_a_rejection_reason(table_of):
    expected_reasons = {
        "2020-01-02,007,1,2,3,4,5,6": None,
        "": "blank_line",
        '2020-01-02,"007,1,2,3,4,5,6': "broken_quotes",
        "2020-01-02,007,1,2,3,4,5": "wrong_field_count",
        "2020-01-02,,1,2,3,4,5,6": "missing_ticker",
        "2020-02-30,007,1,2,3,4,5,6": "bad_date",
        "2020-01-02,007,1,2,3,4,nan,6": "bad_number",
    }
    header = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume"
    lines = [
        [1, line_no, text]
        for line_no, text in enumerate([header, *expected_reasons], 1)
    ]
    validated_df = judge_bar_lines(
        table_of(
            "bar_csv_lines",
            [*lines, [2, 1, header.lower()], [2, 2, next(iter(expected_reasons))]],
        )
    )
    actual_reasons = [
        row[2]
        for row in collect_sorted_rows(validated_df, "run_id", "line_no", "reason")
    ]
    assert actual_reasons == [*expected_reasons.values(), "bad_header", "bad_header"]
    assert collect_sorted_rows(
        validated_df.filter("reason IS NULL"), "ticker", "open_price", "adj_close"
    ) == [("007", 1.0, 5.0)]
