"""Word shingling and MinHash using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterbell.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    remaining_lengths,
    run_start_mask,
    splitmix64,
    segment_sum,
)
from afterbell.llm.words import TokenizedTexts, hash_strings

EMPTY = np.iinfo(np.uint64).max
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets into them.

    Only ASCII letters are lowercased. A text with fewer than `shingle_size` words yields a single shingle of all its
    words, and a text with no words yields none.
    """
    tokens = TokenizedTexts(texts)
    token_hashes = hash_strings(pc.ascii_lower(tokens.vocabulary))[tokens.ids]
    remaining_tokens = remaining_lengths(tokens.bounds)
    shingles = token_hashes.copy()
    for shift in range(1, shingle_size):
        shingles *= HASH_MULTIPLIER
        shingles[:-shift] += token_hashes[shift:] * (remaining_tokens[:-shift] > shift)
    is_start = remaining_tokens >= shingle_size
    is_start[tokens.bounds[:-1][tokens.counts > 0]] = True
    shingles = splitmix64(shingles[is_start])
    offsets = lengths_to_offsets(segment_sum(is_start, tokens.bounds))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles, segment_ids(offsets))
    return shingles[is_first_occurrence], lengths_to_offsets(
        segment_sum(is_first_occurrence, offsets)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the MinHash signature of each sorted shingle set: the minimum hash in each of `num_bins` hash ranges.

    An empty bin copies the first non-empty bin in its own pseudorandom probe order, which is the same for all sets.
    Two signatures therefore match in a bin with probability equal to the Jaccard similarity, even for tiny sets.
    """
    bin_ids = (
        (shingles >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
    ).astype(np.int64)
    flat_indices = segment_ids(offsets) * num_bins + bin_ids
    is_bin_min = run_start_mask(flat_indices)
    sparse = np.full((len(offsets) - 1, num_bins), EMPTY)
    sparse.flat[flat_indices[is_bin_min]] = shingles[is_bin_min]
    dense = sparse.copy()
    text_ids, empty_bins = np.nonzero(
        (sparse == EMPTY) & (np.diff(offsets) > 0)[:, None]
    )
    for probe_bins in np.argsort(
        splitmix64(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins), axis=0
    ):
        if not len(text_ids):
            break
        probed_hashes = sparse[text_ids, probe_bins[empty_bins]]
        found = probed_hashes != EMPTY
        dense[text_ids[found], empty_bins[found]] = probed_hashes[found]
        text_ids = text_ids[~found]
        empty_bins = empty_bins[~found]
    return dense


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket id for each band of each signature."""
    salted = splitmix64(signatures ^ splitmix64(np.arange(signatures.shape[1])))
    return salted.reshape(len(signatures), -1, num_bands).sum(axis=1).view(np.int64)
