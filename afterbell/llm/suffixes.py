"""Batched suffix array construction for many short sequences, using prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from afterbell.llm.arrays import run_start_indices, run_start_mask

COMPARISON_BATCH_SIZE = 1 << 18


class SuffixArray:
    """Generalised suffix array over concatenated sequences. Each suffix ends at the end of its own sequence.

    `keys[i]` is the sort key for the first `width` symbols of suffix i, and `suffix_lengths[i]` is its length. Each
    pass sorts only the suffixes that are still tied. Memory use is a fixed number of integers per symbol, regardless
    of repeat length.

    `order` is the suffix array. `ranks[i]` is the index in `order` of the first suffix that ties with suffix i.
    """

    def __init__(self, keys: np.ndarray, suffix_lengths: np.ndarray, width: int = 1):
        size = len(keys)
        self._symbols = keys
        self._room = suffix_lengths.astype(np.int32)
        self.ranks = np.zeros(size, np.int32)
        slots = tied = np.arange(size, dtype=np.int32)
        while len(tied):
            sort_order = np.argsort(keys)
            tied = tied[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            self.ranks[tied] = slots[run_start_indices(is_run_start)]
            is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
                self._room[tied] >= width
            )
            slots = slots[is_unresolved]
            tied = tied[is_unresolved]
            keys = self.ranks[tied].astype(np.int64) * (size + 1)
            keys += np.where(
                self._room[tied] > width,
                self.ranks.take(tied + width, mode="clip") + 1,
                0,
            )
            width *= 2

    @property
    def order(self) -> np.ndarray:
        """The suffix array, with ties broken by position."""
        packed = self.ranks.astype(np.int64) << 32 | np.arange(len(self.ranks))
        packed.sort()
        return packed.astype(np.int32)

    def common_prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return `order` and the LCP array: the longest common prefix length of each suffix and its predecessor.

        Requires `width` to be 1. If two adjacent suffixes stay adjacent after dropping their first symbol, their LCP
        is one more than that of the shorter pair, so only the last pair of each such chain is compared directly.
        This takes O(n log n) comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        symbols, order = self._symbols, self.order
        previous = np.empty_like(order)
        previous[order] = np.roll(order, 1)
        max_lcp = np.minimum(self._room, self._room[previous]) * (
            symbols == symbols[previous]
        )
        max_lcp[order[:1]] = 0
        is_chained = (max_lcp > 1) & (np.roll(previous, -1) == previous + 1)
        lcp, active, step = (
            np.minimum(max_lcp, 1),
            np.flatnonzero((max_lcp > 1) & ~is_chained),
            0,
        )
        while len(active):
            step = max(1, min(2 * step, COMPARISON_BATCH_SIZE // len(active)))
            offsets = lcp[active, None] + np.arange(step)
            left, right = (
                symbols.take(starts[:, None] + offsets, mode="clip")
                for starts in (active, previous[active])
            )
            is_match = (left == right) & (offsets < max_lcp[active, None])
            all_match = is_match.all(axis=1)
            lcp[active] += np.where(all_match, step, is_match.argmin(axis=1))
            active = active[all_match]
        positions = np.arange(len(order), dtype=np.int32)
        chain_ends = np.minimum.accumulate(
            np.where(is_chained, len(order), positions)[::-1]
        )[::-1]
        return order, (lcp[chain_ends] + chain_ends - positions)[order]

    def repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both positions and the LCP of each adjacent suffix pair whose LCP is at least `min_length`."""
        order, lcp = self.common_prefixes()
        indices = np.flatnonzero(lcp >= min_length)
        return order[indices - 1], order[indices], lcp[indices]
