import os

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from afterbell.llm.arrays import get_binary_buffers, remaining_lengths
from afterbell.llm.prefix_free import argsort_by_suffix
from afterbell.llm.suffixes import SuffixArray

TEXTS = st.lists(
    st.text("ab\x00", max_size=60).map(str.encode), min_size=1, max_size=6
).filter(any)


def get_suffixes(texts):
    return [text[start:] for text in texts for start in range(len(text))]


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 6))
@example([b"a" * 40, b"a" * 33], 5)
def test_suffix_order_and_lcp_match_naive_sort(texts, min_length):
    data, offsets = get_binary_buffers(pa.array(texts))
    suffix_array = SuffixArray(data, remaining_lengths(offsets))
    suffixes = get_suffixes(texts)
    assert [suffixes[start] for start in suffix_array.order] == sorted(suffixes)
    adjacent_pairs = [
        (a, b, len(os.path.commonprefix([suffixes[a], suffixes[b]])))
        for a, b in zip(suffix_array.order, suffix_array.order[1:])
    ]
    assert list(zip(*suffix_array.repeats(min_length))) == [
        pair for pair in adjacent_pairs if pair[2] >= min_length
    ]


@settings(max_examples=200)
@given(TEXTS)
def test_equal_suffixes_share_minimum_rank(texts):
    data, offsets = get_binary_buffers(pa.array(texts))
    suffixes = get_suffixes(texts)
    assert SuffixArray(data, remaining_lengths(offsets)).ranks.tolist() == list(
        map(sorted(suffixes).index, suffixes)
    )


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4), st.integers(1, 6))
def test_prefix_free_parse_order_matches_naive_sort(texts, trigger_bytes, modulus):
    texts = [*texts, texts[0] * 3]
    data, offsets = get_binary_buffers(pa.array(texts))
    suffixes = get_suffixes(texts)
    order = argsort_by_suffix(
        data, offsets, np.arange(len(data)), trigger_bytes, modulus
    )
    assert [suffixes[start] for start in order] == sorted(suffixes)
