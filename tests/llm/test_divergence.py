"""Tests comparing the source audit with a pure-Python reference that uses dense term counts."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from afterbell.llm import divergence
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    rows_equal,
    with_conflicting_columns,
)


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force(rows, min_documents=3, top_terms=200):
    def compute_distribution(docs):
        counts = Counter(term for terms in docs for term in terms if term in vocab)
        return counts, {
            term: 1 + 10**9 * (counts[term] + 1) // (counts.total() + len(vocab))
            for term in vocab
        }

    def rank_scores(part, scores):
        sorted_scores = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
        return [
            (lang, source, part, item.decode(), score, rank)
            for rank, (item, score) in enumerate(sorted_scores, 1)
        ]

    rows, result = [
        (lang or "", source or "", extract_terms(text)) for lang, source, text in rows
    ], []
    for lang in {row[0] for row in rows}:
        docs = [row[1:] for row in rows if row[0] == lang]
        doc_freqs = Counter(term for _, terms in docs for term in set(terms))
        vocab = {term for term, count in doc_freqs.items() if count >= min_documents}
        lang_probs = compute_distribution(terms for _, terms in docs)[1]
        source_stats = {
            name: compute_distribution(
                terms for source, terms in docs if source == name
            )
            for name in dict(docs)
        }
        for source, (counts, probs) in source_stats.items():
            peers = {
                name.encode(): peer_probs
                for name, (_, peer_probs) in source_stats.items()
                if name != source
            }
            divergences = {
                name: sum(
                    (probs[t] - peer_probs[t]) ** 2 // peer_probs[t] for t in vocab
                )
                for name, peer_probs in peers.items()
            }
            overrepresented = {
                t: (probs[t] - lang_probs[t]) ** 2 // lang_probs[t]
                for t in counts
                if probs[t] > lang_probs[t]
            }
            result += (
                rank_scores("pair", divergences)
                + rank_scores("term", overrepresented)[:top_terms]
            )
    return result


def run_source_audit(spark, rows, **options):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, source string, text string")
    ).repartition(3)
    return divergence.audit_sources(
        docs_df.withColumns({"term": lit(1), "count": lit(1)}), **options
    ).collect()


@settings(max_examples=200)
@given(st.text() | st.text("aZ@[`{ 9\x1c\x85\xa0Ää_"))
def test_translation_table_tokenizer_matches_regex(text):
    assert divergence.tokenize_and_count(text.encode()) == Counter(extract_terms(text))


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(
            st.text("xy", max_size=1), st.text("äb", max_size=2), st.text("aAbé 1")
        )
    ),
    st.integers(1, 30),
)
def test_partition_term_counts_are_independent_of_flush_threshold(
    rows, flush_threshold
):
    table = pa.table(
        [pa.array([row[n] for row in rows], pa.string()) for n in range(3)],
        ["lang", "source", "text"],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divergence, "TALLIED_TERMS", flush_threshold)
        partial_counts = [
            row
            for batch in divergence._aggregate_partition_terms(table.to_batches(2))
            for row in batch.to_pylist()
        ]
    counts, doc_freqs = Counter(), Counter()
    for row in partial_counts:
        counts.update(
            {
                (row["lang"], source, row["term"]): n
                for source, n in zip(row["sources"], row["counts"])
            }
        )
        doc_freqs[row["lang"], row["term"]] += row["documents"]
    assert counts == Counter(
        (lang, source, term.decode())
        for lang, source, text in rows
        for term in extract_terms(text)
    )
    assert doc_freqs == Counter(
        (lang, term.decode())
        for lang, _, text in rows
        for term in {b"", *extract_terms(text)}
    )
    assert {key[:2] for key in counts} == {row[:2] for row in rows}


@pytest.mark.parametrize(
    "sizes", [{}, {"TALLIED_TERMS": 300, "TILE_SOURCES": 2, "TILE_TERMS": 25}]
)
def test_audit_matches_brute_force(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(divergence, name, size)
    sources = ["web", "web", "web", "Books", "ä", "😀", "\uffff", None, ""]
    rows = [
        ("en", sources[n % 9], generate_text(n, 60) + " Tie tye" * (n % 9 == 3))
        for n in range(60)
    ]
    rows += [
        (None, sources[n % 5], text)
        for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        ("", "web", generate_text(9005, 60)),
        ("en", "digits", "1 2 3"),
        ("en", "silent", None),
    ]
    rows += [
        ("none kept", "a", "rare words"),
        ("none kept", "b", "rare"),
        *[("alone", "a", "same row")] * 3,
    ]
    expected = brute_force(rows, top_terms=15)
    assert ("none kept", "a", "pair", "b", 0, 1) in expected
    assert rows_equal(run_source_audit(spark, rows, top_terms=15), expected)


def test_audit_matches_hand_computed_example(spark):
    # Smoothed probabilities of "a" and "b": 3/4 and 1/4 in x, 1/3 and 2/3 in y, 3/5 and 2/5 across the language.
    rows = [("en", "x", "a A"), ("en", "y", "b")]
    x_probs = (750_000_001, 250_000_001)
    y_probs = (333_333_334, 666_666_667)
    lang_probs = (600_000_001, 400_000_001)
    assert rows_equal(
        run_source_audit(spark, rows, min_documents=1),
        [
            (
                "en",
                "x",
                "pair",
                "y",
                sum((p - q) ** 2 // q for p, q in zip(x_probs, y_probs)),
                1,
            ),
            (
                "en",
                "y",
                "pair",
                "x",
                sum((p - q) ** 2 // q for p, q in zip(y_probs, x_probs)),
                1,
            ),
            (
                "en",
                "x",
                "term",
                "a",
                (x_probs[0] - lang_probs[0]) ** 2 // lang_probs[0],
                1,
            ),
            (
                "en",
                "y",
                "term",
                "b",
                (y_probs[1] - lang_probs[1]) ** 2 // lang_probs[1],
                1,
            ),
        ],
    )


def test_smoothed_probability_is_exact_for_trillions_of_words(spark):
    count, total_count = 10**12 - 2, 3 * 10**13 + 7
    counts_df = spark.createDataFrame([(count, total_count)], "count long, mass long")
    assert (
        counts_df.select(
            divergence._smoothed_probability(col("count"), "mass")
        ).first()[0]
        == 1 + 10**9 * (count + 1) // total_count
    )
