"""An FM-index (Ferragina and Manzini, 2000) over sequences of integer symbols, with batched phrase search."""

import numpy as np

from afterbell.llm.arrays import lengths_to_offsets, concat_ranges, remaining_lengths
from afterbell.llm.suffixes import SuffixArray

# Number of phrases per wavelet tree traversal. Batching keeps the search state in the CPU cache.
PHRASES_AT_ONCE = 1 << 13


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, splitting the alphabet on the least significant bit first.

    Uses the wavelet matrix layout (Claude and Navarro, 2012): on each level, all left children precede all right
    children. The leaves are therefore sorted by symbol, and a traversal ends at the number of smaller symbols plus
    the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_right = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )

    def leaf_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return, for each of `symbols`, the number of smaller symbols plus its rank at the given position.

        `symbols` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ranks = bits.rank(positions)
            positions = np.where(is_right, bits.zeros + ranks, positions - ranks)
        return positions


def _sort_suffixes(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array. Each sequence ends in a unique sentinel, so later symbols in a key never affect it."""
    symbol_bits = max(1, int(text.max(initial=0)).bit_length())
    key_width = 63 // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for step in range(key_width):
        keys <<= symbol_bits
        keys[: max(0, len(text) - step)] |= text[step:]
    return SuffixArray(keys, remaining_lengths(offsets), key_width).order


class FmIndex:
    """A phrase index over the sequences concatenated in `symbols` and delimited by `offsets`.

    Stores only the Burrows-Wheeler transform, as a wavelet tree, and the position of every `sample_every`th suffix
    of each sequence, not the sequences or their full suffix array. Matches never cross a sequence boundary.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, sample_every: int = 16
    ):
        num_sequences = len(offsets) - 1
        text = np.insert(
            symbols.astype(np.int32) + num_sequences,
            offsets[1:],
            np.arange(num_sequences),
        )
        suffix_array = _sort_suffixes(text, offsets + np.arange(num_sequences + 1))
        # Row offsets of the suffixes that start with each symbol. Sentinels sort first.
        self._first_rows = num_sequences + lengths_to_offsets(np.bincount(symbols))
        self._transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - num_sequences + 1, 0)
        )

        # The first suffix of each sequence is always sampled, so LF-mapping reaches a sample before any sentinel.
        sample_counts = -(-np.diff(offsets) // sample_every)
        sequence_ids = np.repeat(np.arange(num_sequences), sample_counts)
        sampled_positions = (
            offsets[sequence_ids]
            + concat_ranges(np.zeros_like(sample_counts), sample_counts) * sample_every
        )
        samples = np.full(len(text), -1, np.int32)
        samples[sampled_positions + sequence_ids] = sampled_positions
        samples = samples[suffix_array]
        self._is_sampled = RankBitVector(samples >= 0)
        self._samples = samples[samples >= 0]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count of each phrase `symbols[start : start + length]`, using backward search.

        A phrase has one row per occurrence. Phrases that are empty or contain a symbol missing from the index have
        no rows and need no rank queries.
        """
        is_indexed = np.append(np.diff(self._first_rows) > 0, False)
        missing_cumsum = lengths_to_offsets(
            ~is_indexed[symbols.clip(-1, len(is_indexed) - 1)]
        )
        candidates = np.flatnonzero(
            (missing_cumsum[starts + lengths] == missing_cumsum[starts]) & (lengths > 0)
        )
        row_ranges = np.zeros((2, len(starts)), np.int64)
        for batch_start in range(0, len(candidates), PHRASES_AT_ONCE):
            batch = candidates[batch_start : batch_start + PHRASES_AT_ONCE]
            row_ranges[:, batch] = self._narrowed(
                symbols, starts[batch] + lengths[batch], lengths[batch]
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def _narrowed(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's row range, starting from its last symbol and narrowing by each preceding symbol."""
        last_symbols = symbols[ends - 1]
        row_ranges = np.stack(
            (self._first_rows[last_symbols], self._first_rows[last_symbols + 1])
        )
        active, step = np.flatnonzero(lengths > 1), 1
        while len(active):
            step += 1
            row_ranges[:, active] = narrowed = self._transform.leaf_places(
                row_ranges[:, active], symbols[ends[active] - step] + 1
            )
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > step)]
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in `symbols` of each row's suffix, by LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.leaf_places(rows[~is_sampled])
            steps = steps + 1
        return positions
