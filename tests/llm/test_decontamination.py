"""Tests comparing decontamination with a brute-force n-gram search. All benchmark items are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import decontamination, fm_index
from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.fm_index import FmIndex, WaveletTree
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(0, 4), max_size=70)
TEXTS = st.lists(st.sampled_from(["a", "A", "b", "ü", "7", "-"]), max_size=25).map(
    " ".join
)


def find_word_matches(text):
    return list(re.finditer(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(doc_id, text, items, window=10):
    matches = find_word_matches(text)
    contaminated_positions = set()
    matched_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        n = min(window, len(item_words))
        ngrams = (
            {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            if n
            else ()
        )
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                contaminated_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    starts = [
        matches[pos].start()
        for pos in sorted(contaminated_positions)
        if pos - 1 not in contaminated_positions
    ]
    ends = [
        matches[pos].end()
        for pos in sorted(contaminated_positions)
        if pos + 1 not in contaminated_positions
    ]
    clean_bytes = b"".join(
        (text or "").encode()[start:end]
        for start, end in zip([0, *ends], [*starts, None])
    )
    return (
        doc_id,
        len(words),
        len(contaminated_positions),
        sorted(map(str, matched_ids - {None})),
        list(zip(starts, ends)),
        clean_bytes.decode(),
    )


def cleaned(spark, rows, items, **options):
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    result_rows = decontamination.decontaminate(
        documents(spark, rows), benchmark_df, **options
    ).collect()
    return [(*row[:4], list(map(tuple, row.spans)), row.kept) for row in result_rows]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 300), max_size=200))
def test_wavelet_tree_ranks_match_brute_force(values):
    symbols = np.array(values, np.int32)
    positions = np.arange(len(values))
    tree = WaveletTree(symbols)
    assert (
        tree.leaf_places(positions).tolist()
        == np.argsort(np.argsort(symbols, stable=True)).tolist()
    )
    expected = [
        (symbols < symbol).sum() + (symbols[: n + 1] == symbol).sum()
        for n, symbol in enumerate(symbols[::-1])
    ]
    assert tree.leaf_places(positions + 1, symbols[::-1]).tolist() == expected


@settings(max_examples=200)
@given(
    st.lists(SYMBOLS, min_size=1, max_size=5),
    SYMBOLS.filter(bool),
    st.integers(1, 5),
    st.integers(1, 20),
)
def test_fm_index_locates_all_occurrences_without_false_positives(
    sequences, phrase, max_length, sample_interval
):
    sequences, phrase = [*sequences, sequences[0], list(range(5))], phrase[:max_length]
    offsets = lengths_to_offsets(list(map(len, sequences)))
    index = FmIndex(np.array(sum(sequences, [])), offsets, sample_interval)
    (range_start,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    assert sorted(index.locate(np.arange(range_start, range_start + count))) == [
        offset + start
        for offset, sequence in zip(offsets, sequences)
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(2 << 20, 8 << 20), (700, 300)]
)
def test_decontamination_matches_brute_force(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    question, answer, null_id_item = (
        generate_text(seed, 30).split() for seed in (1, 2, 3)
    )
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:20])),
        (11, " ".join(answer)),
        (11, "it's 2024"),
    ]
    items += [
        (12, "Zwölf BOXKäMPFER"),
        (13, "ZWÖLF"),
        (14, None),
        (15, "?!"),
        (None, " ".join(null_id_item)),
        items[0],
    ]
    rows = [
        (
            1,
            f"{generate_text(4, 20)} {' '.join(question)} -- {' '.join(answer[:12])}. {generate_text(5, 9)}",
        ),
        (
            2,
            "\n".join(question[3:13]).replace("a", "A")
            + " between "
            + "_".join(question[20:]),
        ),
        (3, " ".join(question[:9])),
        (4, " ".join(question[9:18])),
        (5, f"{generate_text(6, 20_000)} {' '.join(null_id_item)}"),
        *((100 + i, " ".join(answer * 2)) for i in range(30)),
        *make_edge_case_rows(),
    ]
    expected = [brute_force(*row, items) for row in rows]
    assert [row[2] for row in expected[:6]] == [42, 20, 0, 0, 30, 60] and expected[0][
        3
    ] == ["10", "11", "9"]
    assert rows_equal(cleaned(spark, rows, items), expected)


@settings(max_examples=300)
@given(
    st.lists(TEXTS, min_size=1, max_size=5),
    st.lists(TEXTS, min_size=1, max_size=4),
    *[st.integers(1, 9)] * 2,
)
def test_finds_matches_across_section_boundaries(texts, items, section_words, window):
    items = list(enumerate([*items, texts[-1][3:20], "lacking"]))
    benchmark_table = pa.table(
        {
            "item_id": [str(item_id) for item_id, _ in items],
            "text": [text for _, text in items],
        }
    )
    shard = decontamination._DocumentShard(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "SECTION_WORDS", section_words)
        patch.setattr(fm_index, "PHRASES_AT_ONCE", 7)
        shard.search(decontamination.BenchmarkNgrams(benchmark_table, window))
    result_rows = pa.table(shard.cleaned()).to_pylist()
    for row, text in zip(result_rows, texts, strict=True):
        row["spans"] = [tuple(span.values()) for span in row["spans"]]
        assert (None, *row.values()) == brute_force(None, text, items, window)


def test_search_skips_rank_queries_for_phrases_with_out_of_vocabulary_words(
    monkeypatch,
):
    index = FmIndex(np.array([0, 1, 3, 0, 1]), np.array([0, 5]))
    monkeypatch.delattr(WaveletTree, "leaf_places")
    _, counts = index.search(
        np.array([2, 0, 1, 9, 0, 1, -1, 0, 1]),
        np.array([0, 3, 6, 1]),
        np.array([3, 3, 3, 1]),
    )
    assert counts.tolist() == [0, 0, 0, 2]


def test_handles_frequent_single_word_items_and_custom_window(spark):
    rows = [(n, generate_text(n, 200)) for n in range(20)]
    items = [*((n, "Ba") for n in range(50)), (70, generate_text(3, 8))]
    assert rows_equal(
        cleaned(spark, rows, items, window=3),
        [brute_force(*row, items, 3) for row in rows],
    )


def test_empty_benchmark_removes_nothing(spark):
    assert rows_equal(
        cleaned(spark, make_edge_case_rows(), []),
        [brute_force(*row, []) for row in make_edge_case_rows()],
    )


def test_corpus_is_not_shuffled(spark):
    corpus_df = spark.createDataFrame(
        [(1, "Some words", "x")], "doc_id long, text string, kept string"
    )
    benchmark_df = spark.createDataFrame([(1, "words")], "item_id long, text string")
    result_df = decontamination.decontaminate(
        corpus_df, benchmark_df, keep=["text", "kept"]
    )
    assert "Exchange" not in get_executed_plan(result_df) and result_df.select(
        "text", "kept"
    ).first() == ("Some words", "Some ")
