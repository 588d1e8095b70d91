"""Toxicity scoring with boosted trees over dense features of each full text.

A short built-in list of insults is supplemented by a lexicon of words and stems learned from the labels, so the
model generalises to other languages. Training features use out-of-fold lexicons, and calibration uses out-of-fold
predictions; otherwise label leakage would make both overconfident.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from afterbell.llm.arrays import (
    as_numpy,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    to_list_array,
    segment_ids,
    get_binary_buffers,
    segment_reduce,
    segment_sum,
)
from afterbell.llm.boosting import BoostedTrees, IsotonicCalibrator
from afterbell.llm.frames import Columns, Workspace, map_texts, map_batches
from afterbell.llm.training import sample_labelled_examples, sigmoid, with_prediction
from afterbell.llm.words import TokenizedTexts, build_byte_lookup, count_bytes

# Common English insults, and second-person pronouns of English, German, French and Spanish.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum shit stupid worthless"
).split()
SECOND_PERSON_PRONOUNS = "you your youre yours yourself u ur du dich dir dein deine tu toi vous votre tú usted eres".split()
# Leetspeak characters and the letters they replace.
STAND_INS, MEANT = b"013457@$!", b"oieastasi"
OBFUSCATION_PATTERN = r"\pL[\d@$!*._]+\pL|^[\d@$]\pL\pL|\pL\pL[\d$]$"
PUNCTUATION = "\"'()*,-./:;?[]_{}#%&|<>"

STEM_LENGTHS = (3, 4, 5, 6)
LEAST_MENTIONS, MENTIONS_PER_TEXT = 4, 8
STRENGTH_THRESHOLDS = (0.45, 0.65, 0.85)
NEARBY_WORDS, PASSAGE_WORDS = 4, 50
NUM_FOLDS = 5
RAW_SHARE, PRIOR_EXAMPLES = 0.01, 2


def normalise_spelling(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, strip punctuation, and undo leetspeak and elongation. Also return a mask of obfuscated words."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION + "!¡¿«»“”„’")
    data, offsets = get_binary_buffers(trimmed)
    word_ids = segment_ids(offsets)
    is_obfuscated = as_numpy(pc.match_substring_regex(trimmed, OBFUSCATION_PATTERN))
    translation_table = np.frombuffer(bytes.maketrans(STAND_INS, MEANT), np.uint8)
    data = np.where(is_obfuscated[word_ids], translation_table.take(data), data)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[1:] = (
        (data[1:] == data[:-1])
        & (word_ids[1:] == word_ids[:-1])
        & (data[1:] >= ord("a"))
        & (data[1:] <= ord("z"))
    )
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~is_elongated & ~build_byte_lookup(PUNCTUATION.encode()).take(data)
    normalised = to_binary_array(
        data[keep_mask], lengths_to_offsets(segment_sum(keep_mask, offsets))
    ).view(pa.large_string())
    return normalised, is_obfuscated | (segment_sum(is_elongated, offsets) > 0)


def _extract_terms(normalised_words: pa.Array) -> list[pa.Array]:
    """Return each word's prefix stems and the full word, with "." as the end-of-word marker."""
    terminated = pc.utf8_replace_slice(normalised_words, 1 << 30, 1 << 30, ".")
    return [
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS),
        terminated,
    ]


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths: conservative estimates of the fraction of their mentions found in toxic texts."""

    terms: pa.Array
    strengths: np.ndarray

    @classmethod
    def from_counts(cls, terms: pa.Array, toxic: np.ndarray, clean: np.ndarray):
        """Build a lexicon of terms with enough toxic mentions, using the Wilson score lower bound as the strength."""
        mentions, z = np.maximum(toxic + clean, 1), 2.0
        strengths = (
            toxic + z * z / 2 - z * np.sqrt(toxic * clean / mentions + z * z / 4)
        ) / (mentions + z * z)
        is_informative = (toxic >= LEAST_MENTIONS) & (
            strengths >= STRENGTH_THRESHOLDS[0]
        )
        return cls(terms.filter(is_informative), strengths[is_informative])

    def strength_of(self, normalised_words: pa.Array) -> np.ndarray:
        lookup = np.append(self.strengths, 0)
        return np.max(
            [
                lookup[as_numpy(pc.index_in(terms, self.terms).fill_null(-1))]
                for terms in _extract_terms(normalised_words)
            ],
            axis=0,
        )


def _within(
    anchors: np.ndarray, targets: np.ndarray, radius: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the `targets` within `radius` words of each anchor in the same text. Also return per-text offsets."""
    positions = np.flatnonzero(anchors)
    targets = np.flatnonzero(targets)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    low = np.maximum(positions - radius, offsets[text_ids])
    high = np.minimum(positions + radius + 1, offsets[text_ids + 1])
    return np.searchsorted(targets, high) - np.searchsorted(
        targets, low
    ), np.searchsorted(positions, offsets)


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    words = TokenizedTexts(texts)
    normalised, is_obfuscated = normalise_spelling(words.vocabulary)
    is_insult, is_pronoun = (
        as_numpy(pc.is_in(normalised, pa.array(word_list, normalised.type)))
        for word_list in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    strength = lexicon.strength_of(normalised)
    is_toxic = (is_insult | (strength >= STRENGTH_THRESHOLDS[1]))[words.ids]
    lexicon_hits = [
        words.total(hits)
        for hits in (
            is_insult,
            *(strength >= threshold for threshold in STRENGTH_THRESHOLDS),
        )
    ]
    nearby_pronouns, hit_offsets = _within(
        is_toxic, is_pronoun[words.ids], NEARBY_WORDS, words.bounds
    )
    targeted_hits = segment_sum(nearby_pronouns > 0, hit_offsets)
    rate_numerators = [
        *lexicon_hits,
        targeted_hits,
        words.total(is_pronoun),
        words.total(
            as_numpy(pc.match_substring_regex(words.vocabulary, r"\p{Lu}\p{Lu}"))
        ),
        words.total(count_bytes(words.vocabulary, b"!?")),
        words.total(count_bytes(words.vocabulary, b"*#@$%&")),
        words.total(is_obfuscated),
    ]
    return np.column_stack(
        [
            segment_reduce(np.maximum, strength[words.ids], words.bounds),
            segment_reduce(
                np.maximum,
                *_within(is_toxic, is_toxic, PASSAGE_WORDS // 2, words.bounds),
            ),
            *lexicon_hits,
            targeted_hits,
            *(counts / np.maximum(words.counts, 1) for counts in rate_numerators),
        ]
    )


def _count_term_mentions(batch: pa.RecordBatch) -> Columns:
    """Count each term's mentions per `cell`, the index of a (label, fold) combination.

    A text contributes one mention for each distinct word that has the term. A stem used with many suffixes
    therefore outweighs a rare word that happens to be repeated.
    """
    words = TokenizedTexts(batch["text"])
    normalised = normalise_spelling(words.vocabulary)[0].dictionary_encode()
    terms = pa.concat_arrays(_extract_terms(normalised.dictionary)).dictionary_encode()
    term_ids = as_numpy(terms.indices).reshape(len(STEM_LENGTHS) + 1, -1).T
    num_terms = max(len(terms.dictionary), 1)
    text_ids, word_ids = np.divmod(
        distinct(
            segment_ids(words.bounds) * num_terms
            + as_numpy(normalised.indices)[words.ids]
        ),
        num_terms,
    )
    is_distinct = np.diff(term_ids, axis=1, prepend=-1) != 0
    pairs, counts = np.unique(
        (text_ids[:, None] * num_terms + term_ids[word_ids])[is_distinct[word_ids]],
        return_counts=True,
    )
    cell = as_numpy(batch["cell"]).astype(np.int64)[pairs // num_terms]
    totals = np.bincount(
        pairs % num_terms * 2 * NUM_FOLDS + cell,
        np.minimum(counts, MENTIONS_PER_TEXT),
        len(terms.dictionary) * 2 * NUM_FOLDS,
    )
    return {
        "term": terms.dictionary,
        **{
            f"cell_{cell}": totals[cell :: 2 * NUM_FOLDS].astype(np.int32)
            for cell in range(2 * NUM_FOLDS)
        },
    }


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all examples."""
    cell_columns = [f"cell_{cell}" for cell in range(2 * NUM_FOLDS)]
    texts = examples.select(
        "text", (col("label") * NUM_FOLDS + col("fold")).alias("cell")
    )
    partial_counts = map_batches(
        texts,
        _count_term_mentions,
        ", ".join(["term string", *(f"{cell} int" for cell in cell_columns)]),
        batch_bytes=1 << 20,
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(cell).alias(cell) for cell in cell_columns)
    )
    clean, toxic = sum(map(col, cell_columns[:NUM_FOLDS])), sum(
        map(col, cell_columns[NUM_FOLDS:])
    )
    candidates = term_counts.filter((toxic >= LEAST_MENTIONS) & (2 * toxic > clean))
    table = candidates.toArrow()
    terms = table["term"].combine_chunks().cast(pa.large_string())
    clean, toxic = np.stack([as_numpy(table[cell]) for cell in cell_columns]).reshape(
        2, NUM_FOLDS, len(terms)
    )
    train_masks = [np.arange(NUM_FOLDS) != fold for fold in range(NUM_FOLDS + 1)]
    return [
        Lexicon.from_counts(terms, toxic[mask].sum(axis=0), clean[mask].sum(axis=0))
        for mask in train_masks
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier. If training lacked either class, `trees` is empty and all texts score `fallback`."""

    lexicon: Lexicon | None = None
    trees: Sequence[BoostedTrees] = ()
    calibration: IsotonicCalibrator | None = None
    fallback: float = 0.0

    def score(self, texts: pa.Array) -> Columns:
        if not self.trees:
            return {"score": np.full(len(texts), self.fallback)}
        features = extract_dense_features(texts, self.lexicon)
        margins = np.mean([trees.margins(features) for trees in self.trees], axis=0)
        # Blend in a little of the raw score to preserve the ranking where the calibration curve is flat.
        return {
            "score": (1 - RAW_SHARE) * self.calibration(margins)
            + RAW_SHARE * sigmoid(margins)
        }


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `label`; 1 is toxic), as interpreted by `sample_labelled_examples`.

    Term counting and feature extraction run in Spark on at most `max_examples` full documents. The driver collects
    one small row per example, plus all candidate toxic terms. If only one class is present, every text scores that
    label; with no examples, every text scores 0.
    """
    examples = sample_labelled_examples(documents, labels, max_examples).withColumn(
        "turn", xxhash64("text")
    )
    with Workspace(documents.sparkSession) as workspace:
        examples = workspace.store(
            examples.withColumn("fold", pmod("turn", lit(NUM_FOLDS)))
        )
        lexicons = _fit_lexicons(examples)

        def featurise(batch) -> Columns:
            folds = as_numpy(batch["fold"])
            fold_features = [
                extract_dense_features(
                    batch["text"].filter(folds == fold), lexicons[fold]
                )
                for fold in np.unique(folds)
            ]
            features, batch = np.concatenate(fold_features), batch.take(
                np.argsort(folds, kind="stable")
            )
            rows = to_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            return {
                "turn": batch["turn"],
                "fold": batch["fold"],
                "label": batch["label"],
                "features": rows,
            }

        features_df = map_batches(
            examples,
            featurise,
            "turn long, fold int, label int, features array<double>",
        )
        sample = features_df.toArrow().sort_by("turn")
    targets = as_numpy(sample["label"])
    folds = as_numpy(sample["fold"])
    if len(set(targets)) < 2:
        return ToxicityModel(fallback=float(targets[0]) if len(targets) else 0.0)
    features = as_numpy(pc.list_flatten(sample["features"])).reshape(len(targets), -1)
    fold_models = []
    out_of_fold_margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        train_mask = holdout_mask if holdout_mask.all() else ~holdout_mask
        fold_models.append(BoostedTrees.fit(features[train_mask], targets[train_mask]))
        out_of_fold_margins[holdout_mask] = fold_models[-1].margins(
            features[holdout_mask]
        )
    return ToxicityModel(
        lexicons[-1],
        fold_models,
        IsotonicCalibrator.fit(out_of_fold_margins, targets, PRIOR_EXAMPLES),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each `text` in full, in one pass without a shuffle.

    Returns the `keep` columns, a calibrated `score` from 0 to 1, and `predicted`, which is 1 if the score is at least
    `threshold`. The score depends only on the text, so identical texts score the same and null ids pass through. A
    null or empty text has all-zero features. Features include both hit counts and hit rates, so that abuse is not
    diluted in a very long text.
    """
    return with_prediction(
        map_texts(documents, model.score, "score double", keep), threshold
    )
