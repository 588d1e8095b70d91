import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterbell.llm import packing, tokens
from tests.helpers import get_executed_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.test_buckets import find_shuffled_scans


@settings(max_examples=60)
@given(
    st.sampled_from([1, 7, 64, 500]),
    st.lists(st.tuples(st.integers(0, 999), st.integers(1, 10**9)), max_size=30),
)
def test_packing_plan_covers_histogram_exactly(window, entries):
    histogram = np.zeros(window + 1, np.int64)
    used = np.zeros(window + 1, np.int64)
    for length, count in entries:
        histogram[1 + length % window] += count
    for lengths, count in packing.plan_patterns(histogram, length_classes=32):
        assert (
            0 < sum(length * copies for length, copies in lengths.items()) <= window
            and count > 0
        )
        for length, copies in lengths.items():
            used[length] += copies * count
    assert (used == histogram).all()


def test_least_squares_uses_fewer_sequences_than_greedy_packing():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(count for _, count in packing.plan_patterns(histogram)) == 900
    assert (
        sum(count for _, count in packing._pack_best_fit([], histogram.copy())) == 1100
    )


def test_lognormal_lengths_need_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    n_sequences = sum(
        count
        for _, count in packing.plan_patterns(np.bincount(lengths, minlength=4097))
    )
    assert lengths.sum() / (4096 * n_sequences) > 0.995


def test_caching_encoder_matches_full_text_tokenization():
    tokenizer_json = Path(
        os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [
        *" .,aJZ1Σ\u030c\n",
        " Word",
        "word, ",
        "s. ",
        "'",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]

    @settings(max_examples=500)
    @given(
        st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1, max_size=4)
    )
    def assert_ids_match(texts):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert encoder._takes_plain_words
    assert_ids_match()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_every_document(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    window = 256
    rows = [
        *((seed, generate_text(seed, 3 + seed)) for seed in range(80)),
        (100, "Aİ ΣΑΣ é <|endoftext|>x"),
        *make_edge_case_rows(),
    ]
    packed_df = packing.pack_pieces(
        tokens.tokenize_and_chunk(documents(spark, rows), window, tokenizer_path=path),
        window,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, window).collect()
    }

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + window])
            for start in range(0, len(ids), window)
        )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    assert actual == expected
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else window)
        for row in sequences.values()
    )


@pytest.mark.parametrize("tasks", [1, 37])
def test_packs_pieces_without_shuffling_token_ids(spark, no_broadcasts, tasks):
    # A third of the pieces share one length, and the other column names collide with packing's internal columns.
    columns = [
        "if(id % 3 = 0, 5, 1 + id * id % 64) AS length",
        "string(id) AS ids",
        "7 AS block",
        "8 AS place",
    ]
    packed_df = packing.pack_pieces(
        spark.range(3000, numPartitions=tasks).selectExpr(*columns), window=64
    )
    scans = find_shuffled_scans(get_executed_plan(packed_df))
    assert scans and not any("ids" in scan.partition("ReadSchema")[2] for scan in scans)
    assert all(
        table.isTemporary
        for table in spark.sql("SHOW TABLES IN default LIKE 'afterbell_*'").collect()
    )

    pieces = packed_df.collect()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.block, piece.place) == (
            sequence_lengths[piece.sequence_id],
            7,
            8,
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(int(piece.ids) for piece in pieces) == list(range(3000))
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 64
    )


def test_oversized_or_null_length_piece_raises(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(5,), (None,), (4,)], "length long"), window=4
        )
