"""Licence detection using the Dice coefficient between the word bigrams of a passage and those of a template.

A notice is a small part of its document, so passages are compared rather than whole texts. The candidates are runs
of closely spaced hits (bigrams that occur in a template) and the lines and paragraphs within each run. An insertion,
such as a long copyright holder name, ends a run, so candidates can also span several runs, up to the largest bigram
set size that can still match a template.

A different digit or a 'not' barely affects the coefficient but changes the meaning, so each match is post-processed
to extract the stated version and detect negation.
"""

import bisect
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, lit, struct, transform

from afterbell.llm.arrays import (
    as_numpy,
    distinct,
    segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sum,
)
from afterbell.llm.frames import Columns, map_texts
from afterbell.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from afterbell.llm.words import WHITE_SPACE, TokenizedTexts

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
TYPOGRAPHIC_MARKS = "‘’“”„«»–—©"
SPELLING_REPLACEMENTS = {"licence": "license", "https": "http"}
MAX_HIT_GAP = 8
STATEMENT_WORDS, STATEMENT_PARTS = 24, 4
MATCH_SCHEMA = (
    "struct<license: string, dice: double, start: long, end: long, denied: boolean>"
)
# Passages shorter than STATEMENT_BYTES are treated as statements naming a licence, longer ones as licence text.
STATEMENT_BYTES, CONTEXT_BYTES = 200, 40
VERSIONED_NAME_PATTERN = re.compile(r"(.+)-(\d+(?:\.\d+)?)(-Clause)?")
VERSION_PATTERN = re.compile(
    rb"\b(?:version|v)\.?\s*(\d(?:\.\d+)?)\b|\b(\d\.\d+)\b|\b(\d)\Wclause",
    re.IGNORECASE,
)
CLAUSE_END_PATTERN = re.compile(rb"[.!?;:](?:\s|\Z)|\n")
NEGATION_PATTERN = re.compile(
    r"(?i)(?:\b(?:not(?! only)|never|neither|nor|no longer)|n(?:'|’)t)(?: +\w+){0,2} +\Z".encode()
)
GRANT_PATTERN = re.compile(
    rb"\b(?:licen[cs]ed|released|distributed|subject|under)\b", re.IGNORECASE
)


def _normalise_words(words: pa.Array) -> pa.Array:
    words = pc.utf8_trim(pc.utf8_lower(words), TYPOGRAPHIC_MARKS)
    for variant, replacement in SPELLING_REPLACEMENTS.items():
        words = pc.replace_substring(words, variant, replacement)
    return words


def _resolve_version_and_negation(
    name: str, before: bytes, passage: bytes, after: bytes
) -> tuple[str, bool]:
    """Return the licence name with the version stated in the passage, and whether the passage is negated.

    A statement without a version resolves to the licence family, such as 'Apache'.
    """
    is_statement = len(passage) < STATEMENT_BYTES
    if name_match := VERSIONED_NAME_PATTERN.fullmatch(name):
        family, version, suffix = name_match.groups("")
        version_match = VERSION_PATTERN.search(
            passage + CLAUSE_END_PATTERN.split(after)[0] if is_statement else passage
        )
        # Full licence text does not state its clause count and contains numbers other than its version.
        if version_match and (is_statement or version_match[1] and not suffix):
            stated_version = version_match[version_match.lastindex].decode()
            name = (
                name
                if float(stated_version) == float(version)
                else f"{family}-{stated_version}{suffix}"
            )
        elif is_statement:
            name = family
    grant_match = GRANT_PATTERN.search(passage) if is_statement else None
    return name, bool(
        grant_match
        and NEGATION_PATTERN.search(
            CLAUSE_END_PATTERN.split(before + passage[: grant_match.start()])[-1]
        )
    )


class TemplateIndex:
    """An index of template bigram sets, sorted by set size."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        words = TokenizedTexts(
            pa.array([text for _, text in templates], pa.string()), SEPARATORS
        )
        encoded_vocab = _normalise_words(words.vocabulary).dictionary_encode()
        self._words = encoded_vocab.dictionary
        word_ids = as_numpy(encoded_vocab.indices).astype(np.int64)[words.ids]
        bigram_sets = [
            distinct(self._bigrams(word_ids[start:end]))
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        order = np.argsort([len(bigrams) for bigrams in bigram_sets], kind="stable")
        self._names = [templates[i][0] for i in order]
        self._sizes = np.array([len(bigram_sets[i]) for i in order])
        self._known = distinct(np.concatenate(bigram_sets))
        self._holds = np.array([np.isin(self._known, bigram_sets[i]) for i in order])

    @staticmethod
    def _bigrams(word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] << 32 | word_ids[1:]

    def best(self, bigrams: np.ndarray, threshold: float) -> tuple[float, str | None]:
        """Return the highest Dice coefficient and its licence. The licence is None if different licences tie.

        Sets of sizes a and b score at most 2 min(a, b) / (a + b), so templates outside a size range are pruned.
        """
        bigrams = distinct(bigrams)
        min_size_ratio = threshold / (2 - threshold) * (1 - 1e-12)
        low, high = np.searchsorted(
            self._sizes, [len(bigrams) * min_size_ratio, len(bigrams) / min_size_ratio]
        )
        if low == high:
            return 0.0, None
        indices = np.searchsorted(self._known, bigrams).clip(max=len(self._known) - 1)
        shared_counts = self._holds[
            low:high, indices[self._known[indices] == bigrams]
        ].sum(axis=1)
        dice = 2 * shared_counts / (self._sizes[low:high] + len(bigrams))
        names = {self._names[low + i] for i in np.flatnonzero(dice == dice.max())}
        return float(dice.max()), names.pop() if len(names) == 1 else None

    def scan(self, texts: pa.Array, threshold: float) -> Columns:
        words = TokenizedTexts(texts, SEPARATORS)
        encoded_vocab = pa.concat_arrays(
            [self._words, _normalise_words(words.vocabulary)]
        ).dictionary_encode()
        word_ids = as_numpy(encoded_vocab.indices)[len(self._words) :].astype(np.int64)[
            words.ids
        ]
        bigrams = self._bigrams(word_ids)
        is_template_word = word_ids < len(self._words)
        hits = np.flatnonzero(is_template_word[:-1] & is_template_word[1:])
        text_ids = np.searchsorted(words.bounds, hits, "right") - 1
        is_valid = np.isin(bigrams[hits], self._known) & (
            hits + 1 < words.bounds[text_ids + 1]
        )
        hits, text_ids = hits[is_valid], text_ids[is_valid]
        run_bounds = run_offsets(
            run_start_mask(text_ids) | (np.diff(hits, prepend=0) > MAX_HIT_GAP)
        )
        word_lengths = as_numpy(pc.binary_length(words.vocabulary))
        matches_by_row = [[] for _ in texts]
        for chain in self._chains(bigrams, hits, text_ids, run_bounds, threshold):
            passages_by_run = [
                set(_iter_candidate_passages(hits[first:last], words))
                for first, last in zip(chain, chain[1:])
            ]
            matches = [
                match
                for passages in passages_by_run
                for match in self._within(bigrams, passages, threshold)
            ]
            if len(passages_by_run) > 1:
                matches = _select_optimal_matches(
                    [*matches, *self._across(bigrams, passages_by_run, threshold)]
                )
            row = text_ids[chain[0]]
            text_offset = words.edges[row]
            text_bytes = words.data[words.edges[row] : words.edges[row + 1]]
            for dice, name, first, last, _ in matches:
                start = words.starts[first] - text_offset
                end = words.starts[last] + word_lengths[words.ids[last]] - text_offset
                context = (
                    text_bytes[max(0, start - CONTEXT_BYTES) : start],
                    text_bytes[start:end],
                    text_bytes[end : end + CONTEXT_BYTES],
                )
                name, is_denied = _resolve_version_and_negation(
                    name, *map(bytes, context)
                )
                matches_by_row[row].append(
                    (name, dice, int(start), int(end), is_denied)
                )
        return {"matches": matches_by_row}

    def _chains(
        self,
        bigrams: np.ndarray,
        hits: np.ndarray,
        text_ids: np.ndarray,
        run_bounds: np.ndarray,
        threshold: float,
    ) -> Iterator[list[int]]:
        """Yield the run bounds of each chain of adjacent runs that a match could span, if the chain has enough hits.

        A match that shares s bigrams with its template has at most s (2 / threshold - 2) others, so it cannot cross
        a gap with more distinct bigrams than that. s is bounded by the chain's hit count and the largest template.
        """
        if not len(hits):
            return
        max_gap_ratio = (2 / threshold - 2) * (1 + 1e-12)
        run_sizes = np.diff(run_bounds)
        is_chain_start = run_start_mask(text_ids[run_bounds[:-1]])
        gap_sizes = np.zeros(len(run_sizes), np.int64)
        gap_starts = hits[run_bounds[:-1][~is_chain_start] - 1] + 1
        gap_bounds = np.append(
            0, np.cumsum(hits[run_bounds[:-1][~is_chain_start]] - gap_starts)
        )
        prev_indices = _previous(
            bigrams[concat_ranges(gap_starts, np.diff(gap_bounds))]
        )
        gap_sizes[~is_chain_start] = segment_sum(
            prev_indices < gap_bounds[segment_ids(gap_bounds)], gap_bounds
        )
        while True:
            chain_bounds = run_offsets(is_chain_start)
            hit_counts = segment_sum(run_sizes, chain_bounds)
            is_gap_too_wide = ~is_chain_start & (
                gap_sizes
                > max_gap_ratio
                * np.minimum(hit_counts, self._sizes[-1])[segment_ids(chain_bounds)]
            )
            if not is_gap_too_wide.any():
                break
            is_chain_start |= is_gap_too_wide
        for chain_id in np.flatnonzero(
            hit_counts >= threshold / (2 - threshold) * self._sizes[0]
        ):
            yield run_bounds[
                chain_bounds[chain_id] : chain_bounds[chain_id + 1] + 1
            ].tolist()

    def _within(
        self, bigrams: np.ndarray, passages: set[tuple[int, int]], threshold: float
    ) -> list[tuple]:
        """Return the non-overlapping matches among the passages of a single run."""
        candidates = [
            (
                *self.best(bigrams[start:end], threshold),
                start,
                end,
                len(distinct(bigrams[start:end])),
            )
            for start, end in passages
        ]
        return _drop_overlapping_matches(
            [match for match in candidates if match[0] >= threshold and match[1]]
        )

    def _across(
        self,
        bigrams: np.ndarray,
        passages_by_run: list[set[tuple[int, int]]],
        threshold: float,
    ) -> Iterator[tuple]:
        """Yield matches that extend from the start of a passage to the end of a passage in a later run.

        Only bigrams shared with the template count towards the weight of a match. Starts are visited in reverse
        order, and `first_seen` holds the first position of each distinct bigram from the current start, truncated at
        the size where no template can match. This bounds the work per start, even for repetitive text.
        """
        min_size_ratio = threshold / (2 - threshold) * (1 - 1e-12)
        max_size = int(self._sizes[-1] / min_size_ratio)
        offset = min(passages_by_run[0])[0]
        ends = (
            distinct(
                np.array([end for passages in passages_by_run for _, end in passages])
            )
            - offset
        )
        bigrams = bigrams[offset : offset + ends[-1]]
        indices = np.searchsorted(self._known, bigrams).clip(max=len(self._known) - 1)
        is_hit = self._known[indices] == bigrams
        prev_indices = _previous(bigrams)
        first_seen = np.zeros(0, np.int64)
        prev_start = len(bigrams)
        for passages in reversed(passages_by_run):
            run_end = max(end for _, end in passages) - offset
            for start in sorted(
                {start - offset for start, _ in passages}, reverse=True
            ):
                first_seen = np.concatenate((np.arange(start, prev_start), first_seen))
                first_seen = first_seen[prev_indices[first_seen] < start][
                    : max_size + 1
                ]
                prev_start = start
                hits = first_seen[is_hit[first_seen]]
                candidate_ends = distinct(
                    ends[np.searchsorted(ends, hits[hits >= run_end], "right")]
                )
                sizes = np.searchsorted(first_seen, candidate_ends)
                hit_counts = np.searchsorted(hits, candidate_ends)
                can_match = (sizes <= max_size) & (hit_counts >= min_size_ratio * sizes)
                if not can_match.any():
                    continue
                candidate_ends = candidate_ends[can_match]
                sizes = sizes[can_match]
                shared_counts = self._holds[:, indices[hits]].cumsum(axis=1)[
                    :, hit_counts[can_match] - 1
                ]
                scores = 2 * shared_counts / (self._sizes[:, None] + sizes)
                for end_idx in np.flatnonzero(scores.max(axis=0) >= threshold):
                    dice, template_idx = (
                        float(scores[:, end_idx].max()),
                        scores[:, end_idx].argmax(),
                    )
                    if (
                        len(
                            names := {
                                self._names[i]
                                for i in np.flatnonzero(scores[:, end_idx] == dice)
                            }
                        )
                        == 1
                    ):
                        yield dice, names.pop(), offset + start, offset + int(
                            candidate_ends[end_idx]
                        ), int(shared_counts[template_idx, end_idx])


def _previous(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    prev_indices = np.full(len(values), -1)
    duplicates = np.flatnonzero(~run_start_mask(values[order]))
    prev_indices[order[duplicates]] = order[duplicates - 1]
    return prev_indices


def _iter_candidate_passages(
    hits: np.ndarray, words: TokenizedTexts
) -> Iterator[tuple[int, int]]:
    """Yield the first and last word index of a run of hits and its paragraphs, lines, sentences and contiguous parts.

    A reworded statement surrounded by unrelated hits fits none of these, so short sequences of parts with few gaps
    are also yielded.
    """
    yield int(hits[0]), int(hits[-1]) + 1
    part_bounds = run_offsets(run_start_mask(hits - np.arange(len(hits)))).tolist()
    positions = hits.tolist()
    for num_parts in range(2, min(len(part_bounds), STATEMENT_PARTS + 1)):
        for first, last in zip(part_bounds, part_bounds[num_parts:]):
            start = positions[first]
            end = positions[last - 1] + 1
            if end - start <= min(STATEMENT_WORDS, 1.5 * (last - first)):
                yield start, end
    first_word_starts = words.starts[hits]
    second_word_starts = words.starts[hits + 1]
    run_bytes = words.data[first_word_starts[0] : second_word_starts[-1]].tobytes()
    for pattern in (rb"\n\W*\n", rb"\n", rb"\n|[.!?]\s"):
        breaks = first_word_starts[0] + np.array(
            [match.start() for match in re.finditer(pattern, run_bytes)], np.int64
        )
        section_ids = np.searchsorted(breaks, first_word_starts)
        in_same_section = section_ids == np.searchsorted(breaks, second_word_starts)
        section_hits = hits[in_same_section]
        section_ids = section_ids[in_same_section]
        for is_start in (
            run_start_mask(section_ids),
            run_start_mask(section_ids, section_hits - np.arange(len(section_hits))),
        ):
            yield from zip(
                section_hits[is_start].tolist(),
                (section_hits[np.roll(is_start, -1)] + 1).tolist(),
            )


def _match_score(match: tuple) -> float:
    return match[0] ** 2 * match[4]


def _drop_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    """Resolve overlaps greedily by score (Dice-weighted distinct bigram count) and return the matches by position."""
    covered, selected = set(), []
    for match in sorted(matches, key=lambda m: (-_match_score(m), m[2], m[3])):
        if covered.isdisjoint(span := range(match[2], match[3] + 1)):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda m: m[2])


def _select_optimal_matches(matches: list[tuple]) -> list[tuple]:
    """Return the non-overlapping matches with the highest total score, ordered by position.

    Uses weighted interval scheduling so that one match spanning several runs does not displace two separate licences.
    """
    matches = sorted(matches, key=lambda m: (m[3], -m[2]))
    ends = [match[3] for match in matches]
    best_totals = [0.0]
    selected = []
    for match in matches:
        best_totals.append(
            max(
                best_totals[-1],
                best_totals[bisect.bisect_left(ends, match[2])] + _match_score(match),
            )
        )
    remaining = len(matches)
    while remaining := bisect.bisect_left(best_totals, best_totals[remaining]):
        selected.append(matches[remaining - 1])
        remaining = bisect.bisect_left(ends, selected[-1][2])
    return selected[::-1]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect licences in each full `text`, in one pass without a shuffle. Case, punctuation and layout are ignored.

    `templates` are (name, text) pairs. Returns the `keep` columns, `matches`, and the `license` and `dice` of the best
    match that is not denied, with ties going to the last name in sort order. Each match has a `license`, a `dice` of
    at least `threshold`, its span in UTF-8 bytes, and a `denied` flag for negations such as "not licensed under". Any
    licence grant ranks above "All rights reserved". Versioned names take the version stated in the text.

    Texts without a match, including null and empty ones, get a null `license` and a `dice` of 0. Rows are processed
    independently, so duplicate rows get identical results and null ids pass through. Long texts are not split, and
    scanning one takes about ten times its size in memory.
    """
    index = TemplateIndex(templates)
    matches_df = map_texts(
        documents,
        lambda texts: index.scan(texts, threshold),
        f"matches array<{MATCH_SCHEMA}>",
        keep,
    )

    def build_sort_key(match: Column) -> Column:
        is_grant = match.license != PROPRIETARY_LICENSE
        return struct(
            is_grant.alias("grants"),
            match.dice.alias("dice"),
            match.license.alias("name"),
        )

    best_match = array_max(
        transform(F.filter("matches", lambda match: ~match.denied), build_sort_key)
    )
    return matches_df.withColumns(
        {"license": best_match["name"], "dice": coalesce(best_match["dice"], lit(0.0))}
    )
