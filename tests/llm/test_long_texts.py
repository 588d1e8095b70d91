"""Test peak task memory on a single, fully repetitive 20 MB text, the worst case for suffix sorting."""

import tracemalloc

import pyarrow as pa
import pytest

from afterbell.llm import decontamination, divergence, licenses, quality, repetition
from afterbell.llm.license_templates import TEMPLATES
from tests.llm.corpus import generate_text

NOTICE = "Released under the MIT License."
COPIES, WORDS = 610, 5_000


@pytest.fixture(scope="module")
def text():
    return pa.array([f"{generate_text(1, WORDS)}\n" * COPIES + NOTICE])


def longest_repeat(text):
    return repetition._compute_repetition_metrics(text, 5)["longest_repeat"][0]


def words_hit(text):
    shard = decontamination._DocumentShard(text)
    shard.search(
        decontamination.BenchmarkNgrams(
            pa.table({"item_id": ["1"], "text": [generate_text(1, 12)]}), 10
        )
    )
    return shard.cleaned()["n_hit"][0]


@pytest.mark.parametrize(
    ("work", "expected", "times_the_size"),
    [
        (longest_repeat, (COPIES - 1) * WORDS, 20),
        (words_hit, 12 * COPIES, 10),
        (
            lambda text: licenses.TemplateIndex(TEMPLATES).scan(text, 0.8)["matches"][
                0
            ][0][0],
            "MIT",
            10,
        ),
        (
            lambda text: len(quality.extract_passage_features(text)[0]),
            COPIES * WORDS // 64 + 1,
            30,
        ),
        (
            lambda text: divergence.tokenize_and_count(
                text[0].as_py().encode()
            ).total(),
            COPIES * WORDS + 5,
            10,
        ),
    ],
    ids=["repetition", "decontamination", "licenses", "quality", "divergence"],
)
def test_peak_memory_stays_within_fixed_multiple_of_input_size(
    text, work, expected, times_the_size
):
    tracemalloc.start()
    try:
        actual = work(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        text.nbytes > 20e6
        and actual == expected
        and peak_bytes < times_the_size * text.nbytes
    )
