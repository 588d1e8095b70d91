from collections import Counter

from afterbell.llm.repetition import RepetitionRules, check_repetition
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    words_of,
)


def brute_force(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]

    def find_repeated_positions(n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    repeated_positions = find_repeated_positions(5)
    longest = 0
    while find_repeated_positions(max(5, longest + 1)):
        longest = max(5, longest + 1)
    n_chars = sum(map(len, words))
    fraction = sum(len(words[position]) for position in repeated_positions) / max(
        n_chars, 1
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        longest,
    )
    return (
        doc_id,
        *counts,
        failed,
        not failed and fraction <= 0.2 and longest <= 200,
        fraction,
    )


def test_metrics_and_filter_flags_match_brute_force(spark):
    ngram = "a b c d e"
    long_ngram = " ".join(letter * 30 for letter in "abcde")
    rows = [
        (1, f"{ngram} {generate_text(1, 40)} {ngram}"),
        (2, f"{ngram} {generate_text(1, 39)} {ngram}"),
        (3, f"{long_ngram} {generate_text(2, 60)} {long_ngram}"),
        (4, "x " * 6),
        (5, "x " * 5),
        (6, f"one line\n\n \n \none line\none line \n{generate_text(3, 20)}\none line"),
        (
            7,
            f"{generate_text(4, 201)} {generate_text(5, 2000)} {generate_text(4, 201)}",
        ),
        (8, ngram),
        (9, ngram),
        *make_edge_case_rows(),
    ]
    actual = check_repetition(documents(spark, rows)).collect()
    assert rows_equal(actual, [brute_force(*row) for row in rows])
    flags = {row.doc_id: (row.base_failed, row.kept) for row in actual}
    assert [flags[doc_id] for doc_id in (1, 2, 3, 7)] == [
        (False, True),
        (True, False),
        (False, False),
        (False, False),
    ]


def test_rules_are_configurable_and_outputs_overwrite_passthrough_columns(spark):
    result = check_repetition(
        documents(spark, [(1, "a b a b")]),
        RepetitionRules(repeat_words=2),
        ["text", "kept"],
    )
    assert result.select("text", "n_repeat_words", "kept").first() == (
        "a b a b",
        4,
        False,
    )
