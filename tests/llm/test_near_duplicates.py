import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from afterbell.llm import minhash, near_duplicates
from afterbell.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    words_of,
)


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def expected_components(rows, share_bucket=lambda a, b: True):
    sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            sets[a]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
            and share_bucket(a, b)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, labels)
            if other == label and doc_id is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingle_set), min(members, default=None))
        for row, shingle_set, members in zip(rows, sets, ids)
    ]


def make_near_duplicate_rows():
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    numbered_text = " ".join(f"w{i}" for i in range(44))
    return [
        (7, base),
        (3, base.replace("b", "B").replace(" ", "\n\t")),
        *(
            (20 + step, replace_words(base, set(range(5, 5 + 30 * step, 10))))
            for step in range(1, 7)
        ),
        *(
            (100 + seed, f"{passage} {generate_text(seed + 10, seed)}")
            for seed in range(40)
        ),
        (200, numbered_text),
        (201, " ".join(numbered_text.split()[:34])),
        (202, " ".join(numbered_text.split()[11:])),
        (210, "too short"),
        (211, "TOO  short"),
        (212, "too short Ä"),
        (213, "too short ä"),
        (214, ""),
    ]


def test_groups_match_all_pairs_comparison(spark):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert rows_equal([row[:3] for row in actual], expected_components(rows))
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id in (201, 202)
    } == {201: 200, 202: 202}


def test_finds_edges_between_spokes_that_do_not_match_bucket_center(spark):
    passage = generate_text(1, 80)
    rows = [
        (2 * seed + variant, f"{passage} {generate_text(seed + 10, 30)} end{variant}")
        for seed in range(30)
        for variant in (0, 1)
    ]
    buckets = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array([text for _, text in rows]), 5), 1
    )
    assert np.unique(buckets, return_counts=True)[1].max() > 30
    actual = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(bands=1, band_rows=1)
    ).collect()
    assert rows_equal(
        [row[:3] for row in actual],
        expected_components(rows, lambda a, b: buckets[a] == buckets[b]),
    )


def test_many_variants_near_similarity_threshold_are_grouped_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SPOKES", 8)
    monkeypatch.setattr(near_duplicates, "TILE_CENTRES", 16)
    rng = random.Random(0)
    base = generate_text(1, 150).split(" ")
    rows = []
    for doc_id in range(150):
        positions = rng.sample(range(0, 150, 3), 2 + doc_id % 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}" if n in positions else word
                    for n, word in enumerate(base)
                ),
            )
        )
    expected = expected_components(rows)
    assert 10 < len({component for _, _, component in expected}) < 100
    assert rows_equal(
        [row[:3] for row in near_duplicate_groups(documents(spark, rows)).collect()],
        expected,
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_candidate_pairs_scale_linearly_with_documents_and_true_edges(
    spark, monkeypatch, count
):
    rng = random.Random(0)
    rows = []
    intact_shingles = np.ones((count, 146), np.float32)
    for doc_id in range(count):
        positions = rng.sample(range(150), 4)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}at{n}" if n in positions else f"word{n}"
                    for n in range(150)
                ),
            )
        )
        for position in positions:
            intact_shingles[doc_id, max(0, position - 4) : position + 1] = 0
    edges = np.argwhere(
        np.triu(175 * (intact_shingles @ intact_shingles.T) >= 75 * 2 * 146, 1)
    )
    labels = np.arange(count)
    for edge in edges:
        labels[labels == labels[edge].max()] = labels[edge].min()

    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(candidates, *args):
        pair_counts.append(candidates.count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    actual = (
        near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert len(edges) and sorted(actual) == list(enumerate(labels))
    assert len(pair_counts) == 2 and sum(pair_counts) < SimilarityConfig.bands * (
        count + len(edges)
    )


def test_densified_signatures_estimate_similarity_even_for_small_sets():
    texts = [
        " ".join(f"{seed}w{i}" for i in range(start, start + 10))
        for seed in range(200)
        for start in (0, 2)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(texts), 5), 128
    )
    assert (signatures != minhash.EMPTY).all()
    assert abs((signatures[::2] == signatures[1::2]).mean() - 4 / 8) < 0.02


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (5, replace_words(text, {50})),
        (None, text),
        (6, None),
        (None, "alone"),
    ]
    assert rows_equal(
        drop_near_duplicates(documents(spark, rows)).collect(),
        [(2, text), (6, None), (None, "alone")],
    )


def test_short_text_hashes_are_independent_of_batch_position():
    def hash_shingles(*texts):
        hashes, offsets = minhash.compute_shingle_sets(pa.array(texts), 5)
        return [text_hashes.tolist() for text_hashes in np.split(hashes, offsets[1:-1])]

    other = generate_text(1, 20)
    for text in (generate_text(2, n_words) for n_words in range(1, 7)):
        assert (
            hash_shingles(text, other)[0]
            == hash_shingles(other, text)[1]
            == hash_shingles(other, text, "end")[1]
            == hash_shingles(text)[0]
        )


def test_duplicate_short_texts_form_one_group(spark):
    rows = list(enumerate(["Thanks"] * 9))
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, rows)).collect()
    } == {0}
