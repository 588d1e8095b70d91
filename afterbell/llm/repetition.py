"""Quality rules that filter out repetitive texts, using a word-level suffix array to find repeats."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from afterbell.llm.arrays import (
    as_numpy,
    span_mask,
    distinct,
    segment_reduce,
    remaining_lengths,
    segment_sum,
)
from afterbell.llm.frames import Columns, map_texts
from afterbell.llm.suffixes import SuffixArray
from afterbell.llm.words import WHITE_SPACE, TokenizedTexts, count_bytes

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, repeat_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a run of at least `repeat_words` words that occurs more than once in a text; occurrences may overlap.
    The base rules require at least `min_words` words, with at most `max_word_percent` percent of them in repeats.
    The span rules limit the fraction of characters covered by repeats and the word count of the longest repeat.
    """

    repeat_words: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 200


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = count_bytes(lines, WHITE_SPACE) < as_numpy(pc.binary_length(lines))
    text_idx = as_numpy(pc.list_parent_indices(lines_per_text))[is_nonblank]
    distinct_keys = distinct(
        text_idx * len(lines) + as_numpy(lines.dictionary_encode().indices)[is_nonblank]
    )
    return np.bincount(text_idx, minlength=len(texts)) - np.bincount(
        distinct_keys // len(lines), minlength=len(texts)
    )


def _compute_repetition_metrics(texts: pa.Array, repeat_words: int) -> Columns:
    words = TokenizedTexts(texts)
    num_words = len(words.ids)
    # The longest repeat starting at a word is the deepest LCP interval containing its suffix, so it is
    # shared with an adjacent suffix in the suffix array. This covers every maximal repeat.
    left, right, lcp = SuffixArray(
        words.private_ids(), remaining_lengths(words.bounds)
    ).repeats(repeat_words)
    repeat_lengths = np.zeros(num_words, np.int64)
    repeat_lengths[left] = lcp
    repeat_lengths[right] = np.maximum(repeat_lengths[right], lcp)
    starts = np.flatnonzero(repeat_lengths)
    is_repeated = span_mask(num_words, starts, starts + repeat_lengths[starts])
    word_lengths = as_numpy(pc.utf8_length(words.vocabulary))[words.ids]
    return {
        "n_words": words.counts,
        "word_chars": segment_sum(word_lengths, words.bounds),
        "n_symbols": words.total(count_bytes(words.vocabulary, SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": segment_sum(is_repeated, words.bounds),
        "repeat_chars": segment_sum(word_lengths * is_repeated, words.bounds),
        "longest_repeat": segment_reduce(np.maximum, repeat_lengths, words.bounds),
    }


def check_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute repetition metrics over each full `text` and apply `rules`, in one pass without a shuffle.

    Returns the `keep` columns plus `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in any repeat, including its first
    occurrence), `base_failed`, `kept` (true if both the base and span rules pass), `covered_fraction` and
    `longest_repeat`.

    Rows are evaluated independently, so duplicate rows get identical results and null ids pass through. A null or
    empty text has all metrics 0 and fails the base rules. A very long text is suffix-sorted in full, which needs up
    to 20 times its size in memory.
    """
    metrics_df = map_texts(
        documents,
        lambda texts: _compute_repetition_metrics(texts, rules.repeat_words),
        METRICS_SCHEMA,
        keep,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_word_percent * n_words
    )
    covered_fraction = col("repeat_chars") / greatest("word_chars", lit(1))
    passes_span_rules = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & passes_span_rules,
        "covered_fraction": covered_fraction,
    }
    return metrics_df.withColumns(result_columns).drop("repeat_chars")
