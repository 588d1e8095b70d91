"""A quality classifier that learns attention weights over passages from document-level labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from afterbell.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_reduce,
    run_start_mask,
    splitmix64,
    segment_sum,
)
from afterbell.llm.attention import AttentionPool
from afterbell.llm.frames import Columns, Workspace, map_texts
from afterbell.llm.training import sample_labelled_examples, with_prediction
from afterbell.llm.words import TokenizedTexts

PASSAGE_WORDS = 64
WORD_SHAPE_PATTERNS = {
    "lower case": r"^\p{Ll}+[.,;:]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "no letters": r"^\PL+$",
    "digits": r"\d",
    "symbols": r"[#*$%&|<>{}\[\]\\^~=_@/]",
    "run of marks": r"[^\pL\pN]{2}",
    "ends a sentence": r"[.?。]$",
    "ends a clause": r"[,;:]$",
    "exclaims": "!",
}
SHORT_WORD, LONG_WORD = 3, 14


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag keys that duplicate an earlier key, by sorting hashes with the index packed into their low bits."""
    index_bits = np.uint64(len(keys).bit_length())
    packed = np.sort(
        splitmix64(keys) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[
        packed[~run_start_mask(packed >> index_bits)]
        & (np.uint64(1) << index_bits) - np.uint64(1)
    ] = True
    return is_duplicate


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the offsets of each text's bag of passages.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; a text with no words has one empty passage.
    """
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    bag_offsets = lengths_to_offsets(passage_counts)
    text_idx = segment_ids(bag_offsets)
    passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    passage_offsets = np.append(
        words.bounds[text_idx]
        + passage_idx * words.counts[text_idx] // passage_counts[text_idx],
        len(words.ids),
    )

    word_lengths = as_numpy(pc.utf8_length(words.vocabulary))
    shape_masks = [
        as_numpy(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in WORD_SHAPE_PATTERNS.values()
    ]
    vocab_features = np.stack(
        [*shape_masks, word_lengths <= SHORT_WORD, word_lengths >= LONG_WORD], axis=1
    )
    word_ids = words.private_ids()
    prev_ids = np.append(-1, word_ids)[:-1]
    trigrams = splitmix64(
        splitmix64(np.append([-1, -1], word_ids)[:-2]) + prev_ids.astype(np.uint64)
    ) + word_ids.astype(np.uint64)
    line_numbers = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    context_features = [
        word_ids == prev_ids,
        _duplicate_mask(segment_ids(passage_offsets) * len(word_lengths) + words.ids),
        _duplicate_mask(trigrams),
        np.diff(line_numbers, prepend=0)
        * (np.diff(segment_ids(words.bounds), prepend=-1) == 0)
        > 0,
        np.minimum(word_lengths, 2 * LONG_WORD)[words.ids] / LONG_WORD,
    ]
    totals = np.column_stack(
        [
            segment_sum(vocab_features[words.ids], passage_offsets),
            *(segment_sum(values, passage_offsets) for values in context_features),
        ]
    )
    passage_lengths = np.diff(passage_offsets)
    return (
        np.column_stack(
            [
                totals / np.maximum(passage_lengths, 1)[:, None],
                passage_lengths / PASSAGE_WORDS,
            ]
        ),
        bag_offsets,
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. If the training data lacked a class, `pool` is None and every text scores `fallback`."""

    pool: AttentionPool | None
    fallback: float = 1.0

    def score(self, texts: pa.Array) -> Columns:
        if self.pool is None:
            return {
                "score": np.full(len(texts), self.fallback),
                "key_passage": np.zeros(len(texts), np.int32),
            }
        features, bag_offsets = extract_passage_features(texts)
        scores, attention = self.pool.apply(features, bag_offsets)
        top_passages = np.flatnonzero(
            attention
            == segment_reduce(np.maximum, attention, bag_offsets)[
                segment_ids(bag_offsets)
            ]
        )
        return {
            "score": scores,
            "key_passage": top_passages[np.searchsorted(top_passages, bag_offsets[:-1])]
            - bag_offsets[:-1],
        }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_passages: int = 250_000,
) -> QualityModel:
    """Fit a quality model on `labels` (`doc_id`, `label`; 1 is good), as read by `sample_labelled_examples`.

    Spark extracts the passage features. The network is trained on the driver, on at most `max_examples` whole
    documents with at most `max_passages` passages in total. With only one class, every text scores that label.
    With no labels, every text scores 1 so that it is not filtered out.
    """

    def featurize(texts) -> Columns:
        features, bag_offsets = extract_passage_features(texts)
        return {
            "passages": np.diff(bag_offsets),
            "features": to_list_array(
                features.ravel(), bag_offsets * features.shape[1]
            ),
        }

    examples = sample_labelled_examples(documents, labels, max_examples).withColumn(
        "turn", xxhash64("text")
    )
    with Workspace(documents.sparkSession) as workspace:
        features_df = workspace.store(
            map_texts(
                examples,
                featurize,
                "passages long, features array<float>",
                ["turn", "label"],
            )
        )
        features_df = features_df.filter(col("passages") <= max_passages)
        cumulative_df = features_df.select(
            "turn", F.sum("passages").over(Window.orderBy("turn")).alias("so_far")
        )
        cutoff_hash = (
            cumulative_df.filter(col("so_far") <= max_passages)
            .agg(F.max("turn"))
            .first()[0]
        )
        sample = (
            features_df.filter(col("turn") <= lit(cutoff_hash))
            .toArrow()
            .sort_by("turn")
        )
    targets = as_numpy(sample["label"])
    if len(set(targets)) < 2:
        return QualityModel(None, float(targets[0]) if len(targets) else 1.0)
    offsets = lengths_to_offsets(as_numpy(sample["passages"]))
    features = (
        as_numpy(pc.list_flatten(sample["features"]))
        .reshape(offsets[-1], -1)
        .astype(float)
    )
    return QualityModel(AttentionPool.fit(features, offsets, targets))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each `text` using all of its passages, in one pass without a shuffle.

    Returns the `keep` columns, `score` (0 to 1), `key_passage` (zero-based index of the passage with the highest
    attention; the first if tied) and `predicted` (1 if `score` is at least `threshold`). Scores depend only on the
    text, so identical texts get the same score and null ids pass through. A null or empty text is scored as one
    empty passage. A very long text needs up to 30 times its size in memory.
    """
    return with_prediction(
        map_texts(documents, model.score, "score double, key_passage int", keep),
        threshold,
    )
