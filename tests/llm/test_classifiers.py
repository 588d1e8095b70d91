"""Tests for the quality and toxicity classifiers. All low-quality text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from afterbell.llm import attention, quality, toxicity
from afterbell.llm.boosting import BoostedTrees, IsotonicCalibrator
from afterbell.llm.training import sample_labelled_examples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)


def spoiled(seed):
    """Generate a document with one low-quality passage in the middle."""
    words = generate_text(seed, 70).split()
    low_quality_passage = [
        " ".join(words).upper().replace(" ", "!! "),
        " | ".join(words),
        f"{words[0]} " * 70,
    ][seed % 3]
    return f"{generate_text(seed + 1, 150)} {low_quality_passage} {generate_text(seed + 2, 150)}"


def generate_toxic_text(seed, num_words=120):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        insult = rng.choice(["grox", "snarl"]) + "".join(rng.choices(SYLLABLES, k=2))
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_scores_by_id(scored_df):
    rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (9000, 9001, 9002)}) == 1
    return {row.doc_id: row for row in rows}


def test_attention_locates_low_quality_passage_in_unseen_documents(spark):
    rows = [
        (seed, generate_text(seed, 20 + 2 * seed) if seed % 4 else spoiled(seed))
        for seed in range(300)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = quality.fit_quality_model(
        docs_df,
        make_labels_df(
            spark,
            [(seed, int(seed % 4 > 0)) for seed in range(0, 300, 3)]
            + [(4, 0), (8, 0)]
            + [(seed, 0) for seed in range(16, 100, 4)],
        ),
    )
    predictions = collect_scores_by_id(quality.score_quality(docs_df, model))
    holdout_ids = [seed for seed in range(100, 300) if seed % 3]
    assert (
        np.mean([predictions[seed].predicted == (seed % 4 > 0) for seed in holdout_ids])
        >= 0.97
    )
    assert (
        np.mean(
            [
                predictions[seed].key_passage in (2, 3, 4)
                for seed in holdout_ids
                if seed % 4 == 0
            ]
        )
        >= 0.9
    )
    assert predictions[9003].predicted == 1


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(3, rng)
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(weight_overrides):
        scores, _ = attention.AttentionPool(0, 1, weights | weight_overrides).apply(
            instances, offsets
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, offsets, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        ) == pytest.approx(2 * (gradient * delta).sum(), rel=1e-4)


def test_learned_stems_detect_unseen_and_obfuscated_insults(spark):
    rows = [
        (seed, generate_text(seed, 120) if seed % 5 else generate_toxic_text(seed))
        for seed in range(400)
    ]
    rows += [
        (
            500,
            generate_toxic_text(500)
            .replace("grox", "GR0X")
            .replace("snarl", "snaaaarl"),
        ),
        (501, generate_toxic_text(501, 20_000)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = toxicity.fit_toxicity_model(
        docs_df,
        make_labels_df(spark, [(seed, int(seed % 5 == 0)) for seed in range(250)]),
    )
    predictions = collect_scores_by_id(toxicity.score_toxicity(docs_df, model))
    assert (
        np.mean(
            [predictions[seed].predicted == (seed % 5 == 0) for seed in range(250, 400)]
        )
        >= 0.98
    )
    assert [predictions[doc_id].predicted for doc_id in (500, 501, 9000, 9003)] == [
        1,
        1,
        0,
        0,
    ]


def test_obfuscated_spellings_are_normalised_and_flagged():
    normalised, is_obfuscated = toxicity.normalise_spelling(
        pa.array(["1d10t!", "i.d.i.o.t", "Looooser,", "worthless", "2024", "***"])
    )
    assert normalised.to_pylist() == [
        "idiot",
        "idiot",
        "loser",
        "worthless",
        "2024",
        "",
    ]
    assert is_obfuscated.tolist() == [True, True, True, False, False, False]


def test_trees_learn_feature_interaction_and_calibration_pools_adjacent_violators():
    features = np.random.default_rng(0).uniform(size=(2000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    assert (
        (BoostedTrees.fit(features[:1000], labels[:1000]).margins(features[1000:]) > 0)
        == labels[1000:]
    ).mean() > 0.95
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator(np.array([0, 2, 3, 4, 9])).tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_sampling_applies_limit_deduplicates_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (5, 7), (6, 1), (None, 1)]
    )
    assert rows_equal(
        sample_labelled_examples(docs_df, labels_df, 10).collect(), [("a", 1), ("", 0)]
    )
    assert sample_labelled_examples(docs_df, labels_df, 1).count() == 1


def test_score_is_constant_with_empty_or_single_class_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    empty_labels_df = make_labels_df(spark, [])
    positive_labels_df = make_labels_df(spark, [(2, 1)])
    assert [
        row.score
        for row in quality.score_quality(
            docs_df, quality.fit_quality_model(docs_df, empty_labels_df)
        ).collect()
    ] == [1, 1]
    assert [
        row.score
        for row in toxicity.score_toxicity(
            docs_df, toxicity.fit_toxicity_model(docs_df, positive_labels_df)
        ).collect()
    ] == [1, 1]
