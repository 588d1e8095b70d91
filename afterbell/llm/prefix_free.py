"""Suffix sorting of repetitive text by prefix-free parsing (Boucher et al., 2019).

A trigger is a short window whose rolling hash is a multiple of a modulus. Phrases run from one trigger to the
end of the next, so repeated text produces repeated phrases, and only the distinct phrases (the dictionary) are
sorted byte by byte. No phrase suffix that is longer than a trigger is a proper prefix of another. Two suffixes
of the text can therefore be compared by their phrase suffixes, with ties broken by the following parse suffixes.
"""

import numpy as np

from afterbell.llm.arrays import (
    as_numpy,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_binary_buffers,
    remaining_lengths,
    run_start_mask,
    splitmix64,
)
from afterbell.llm.suffixes import SuffixArray

HASH_BASE = 0xD1342543DE82EF95
BYTES_PER_KEY = 7


class RollingHash:
    """Karp-Rabin hashes modulo 2^64 for texts of up to `capacity` bytes. Only the high bits are well mixed."""

    def __init__(self, capacity: int):
        self._symbols = splitmix64(np.arange(256))
        self._powers = np.cumprod(np.full(capacity, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._symbols.take(data) * self._powers[: len(data)], out=prefixes[1:]
        )
        return prefixes

    def of_windows(self, prefixes: np.ndarray, width: int) -> np.ndarray:
        differences = prefixes[width:] - prefixes[:-width]
        return differences * self._inverses[: len(differences)]

    def of_spans(
        self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return (prefixes[ends] - prefixes[starts]) * self._inverses[starts]


def _rank_byte_suffixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    suffix_lengths = remaining_lengths(offsets)
    keys = np.zeros(len(data), np.int64)
    symbols = np.append(data, np.zeros(BYTES_PER_KEY, np.uint8)).astype(np.int16) + 1
    for step in range(BYTES_PER_KEY):
        keys <<= 9
        keys |= symbols[step : step + len(data)] * (suffix_lengths > step)
    return SuffixArray(keys, suffix_lengths, BYTES_PER_KEY).ranks


def argsort_by_suffix(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    trigger_bytes: int = 4,
    modulus: int = 24,
) -> np.ndarray:
    """Return the permutation that sorts `positions` by their suffixes. Each suffix ends at the end of its text."""
    suffix_lengths = remaining_lengths(offsets)
    hasher = RollingHash(len(data))
    hashes = hasher.of_windows(hasher.prefixes(data), trigger_bytes)
    is_phrase_start = np.zeros(len(data), bool)
    is_phrase_start[: len(hashes)] = (hashes >> np.uint64(32)).astype(
        np.uint32
    ) % modulus == 0
    is_phrase_start &= suffix_lengths >= trigger_bytes
    is_phrase_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_phrase_start)
    strides = np.diff(starts, append=len(data))
    is_last_phrase = strides == suffix_lengths[starts]
    lengths = np.where(is_last_phrase, strides, strides + trigger_bytes)

    phrases = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    dictionary, entry_offsets = get_binary_buffers(phrases.dictionary)
    entry_starts = entry_offsets[as_numpy(phrases.indices)]
    dictionary_ranks = _rank_byte_suffixes(dictionary, entry_offsets)
    parse_ranks = SuffixArray(
        dictionary_ranks[entry_starts],
        remaining_lengths(np.append(0, np.flatnonzero(is_last_phrase) + 1)),
    ).ranks

    phrase_idx = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_idx] + positions - starts[phrase_idx]
    ].astype(np.int64)
    next_parse_ranks = np.where(is_last_phrase, 0, np.roll(parse_ranks, -1) + 1)[
        phrase_idx
    ]
    return np.argsort(phrase_suffix_ranks * (len(starts) + 1) + next_parse_ranks)


def compute_window_ids(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return an id per position. Two positions share an id if and only if their `width`-byte windows are equal."""
    order = argsort_by_suffix(data, offsets, positions)
    windows = np.lib.stride_tricks.sliding_window_view(data, width)[positions[order]]
    window_ids = np.empty(len(positions), np.int64)
    window_ids[order] = np.cumsum(run_start_mask(windows.view(f"V{width}").ravel()))
    return window_ids
