import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from afterbell.llm import substrings
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)


def brute_force(docs_df, width):
    rows = docs_df.select("doc_id", "text", xxhash64("text")).collect()
    seen, results = set(), {}
    for doc_id, text, _ in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[2])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removal_mask),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return [results[doc_id, text] for doc_id, text, _ in rows]


def cleaned(docs_df, width):
    rows = substrings.remove_repeated_substrings(docs_df, width).collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept)) for row in rows
    ]


def make_repeated_substring_rows():
    base_text = generate_text(1, 300)
    shared_passage = generate_text(2, 55)
    letters = re.sub("[^a-z]", "", generate_text(3, 200))
    return [
        (30, base_text),
        (10, base_text),
        *((40 + i, replace_words(base_text, {17 * i, 200})) for i in range(12)),
        *(
            (
                100 + seed,
                f"{generate_text(seed + 10, 30)} {shared_passage} {generate_text(seed + 50, 9)}",
            )
            for seed in range(25)
        ),
        (200, "1" + letters[:99] + "2" + letters[100:200] + "3"),
        (201, "4" + letters[:99] + "5" + letters[100:200] + "6"),
        (202, letters[300:360]),
        (203, letters[360:420]),
        (204, letters[300:420]),
        (205, "Was. " * 200 + "ab" * 90),
        (206, generate_text(9003, 30_000)[50_000:140_000]),
    ]


@pytest.mark.parametrize("width", [100, 12])
def test_substring_removal_matches_brute_force(spark, width):
    docs_df = documents(spark, make_repeated_substring_rows() + make_edge_case_rows())
    assert rows_equal(cleaned(docs_df, width), brute_force(docs_df, width))


def test_splitting_hot_seeds_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SAMPLE_SHARE", 0.7)
    monkeypatch.setattr(substrings, "HOT_SEED_SETTINGS", 2)
    monkeypatch.setattr(substrings, "HOT_SEED_OCCURRENCES", 2)
    docs_df = documents(spark, make_repeated_substring_rows())
    assert rows_equal(cleaned(docs_df, 100), brute_force(docs_df, 100))


def test_passage_shared_by_all_documents_does_not_skew_groups(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SAMPLE_SHARE", 1.0)
    max_group_sizes = []
    original_map_groups = substrings.map_groups

    def spy_map_groups(df, key, *args):
        max_group_sizes.append(
            df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
        )
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    rows = [
        (
            seed,
            f"{generate_text(seed + 10, 20)} {generate_text(2, 55)} {generate_text(seed + 500, 20)}",
        )
        for seed in range(200)
    ]
    docs_df = documents(spark, rows).repartition(24)
    assert rows_equal(cleaned(docs_df, 100), brute_force(docs_df, 100))
    assert (
        len(max_group_sizes) == 2
        and max(max_group_sizes) < substrings.HOT_SEED_SETTINGS
    )


def test_text_output_drops_partial_utf8_characters(spark):
    docs_df = documents(spark, [(1, "abcdä"), (2, "xabcdöy")])
    result_df = substrings.remove_repeated_substrings(docs_df, 5, as_text=True).select(
        "doc_id", "kept"
    )
    assert rows_equal(result_df.collect(), [(1, "abcdä"), (2, "xy")])
