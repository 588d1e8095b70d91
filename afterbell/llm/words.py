"""Dictionary-encode the words in a batch of texts, so that per-word values are computed once per distinct word."""

import numpy as np
import pyarrow as pa

from afterbell.llm.arrays import (
    to_binary_array,
    segment_ids,
    get_binary_buffers,
    splitmix64,
    segment_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


class TokenizedTexts:
    """A batch of texts split into words on the `separators` bytes.

    `ids` holds the words of all texts in order, as indices into `vocabulary`, and `bounds` holds each
    text's offset into `ids`. `data` holds the concatenated bytes of all texts; `starts` and `edges` hold
    the byte offsets in `data` of each word and each text, respectively.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.edges = get_binary_buffers(texts)
        is_word_byte = (~build_byte_lookup(separators)).take(self.data)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = self.edges[:-1][np.diff(self.edges) > 0]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = self.data[is_word_byte]
        encoded = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.view(pa.large_string())
        self.starts = np.flatnonzero(is_word_start)
        self.bounds = np.searchsorted(self.starts, self.edges)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def private_ids(self) -> np.ndarray:
        """Return word ids scoped to each text: two ids are equal only for the same word in the same text."""
        return segment_ids(self.bounds) * len(self.vocabulary) + self.ids

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, given per vocabulary entry, over the words of each text."""
        return segment_sum(word_values[self.ids], self.bounds)


def count_bytes(strings: pa.Array, byte_values: bytes) -> np.ndarray:
    data, offsets = get_binary_buffers(strings)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(build_byte_lookup(byte_values).take(data)), offsets
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = get_binary_buffers(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return segment_sum(splitmix64(positions << 8 | data), offsets)
