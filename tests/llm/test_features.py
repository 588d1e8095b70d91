"""Compare classifier features with a word-by-word Python reference. The abusive text is synthetic test data."""

import re

import numpy as np
import pyarrow as pa
import regex

from afterbell.llm import quality, toxicity
from tests.llm.corpus import make_edge_case_rows, generate_text, words_of

TEXTS = [
    "You are an 1d10t, a real IDIOT!! stuuupid m.o.r.o.n groxba",
    f"you {generate_text(1, 4)} snarl {generate_text(2, 24)} jerk {generate_text(3, 25)} Groxle, du l0ser$ #1",
    "Again again again again\nagain\n\nTHE END: $5 (see http://a.example/x_y) Donaudampfschifffahrtsgesellschaft!",
    *((text or "")[:5000] for _, text in make_edge_case_rows()),
]


def expected_passage_features(text):
    matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    words = [match[0] for match in matches]
    n_passages = max(1, -(-len(matches) // 64))
    trigrams = [tuple(words[max(0, i - 2) : i + 1]) for i in range(len(words))]
    for start, end in (
        (n * len(words) // n_passages, (n + 1) * len(words) // n_passages)
        for n in range(n_passages)
    ):
        rows = [
            [
                *(
                    bool(regex.search(pattern, word))
                    for pattern in quality.WORD_SHAPE_PATTERNS.values()
                ),
                len(word) <= 3,
                len(word) >= 14,
                i > 0 and word == words[i - 1],
                word in words[start:i],
                trigrams[i] in trigrams[:i],
                i > 0 and "\n" in text[matches[i - 1].end() : matches[i].start()],
                min(len(word), 28) / 14,
            ]
            for i, word in enumerate(words[start:end], start)
        ]
        yield [*np.mean(rows or [[0] * 17], axis=0), len(rows) / 64]


def test_passage_features():
    features, bag_offsets = quality.extract_passage_features(pa.array(TEXTS))
    expected = [list(expected_passage_features(text)) for text in TEXTS]
    assert np.diff(bag_offsets).tolist() == list(map(len, expected))
    np.testing.assert_allclose(features, sum(expected, []))


def deobfuscate_word(word):
    word = word.lower().strip(toxicity.PUNCTUATION + "!¡¿«»“”„’")
    is_obfuscated = bool(regex.search(toxicity.OBFUSCATION_PATTERN, word))
    word = (
        word.translate(str.maketrans("013457@$!", "oieastasi"))
        if is_obfuscated
        else word
    )
    collapsed = re.sub(r"([a-z])\1\1+", r"\1", word)
    return (
        "".join(char for char in collapsed if char not in toxicity.PUNCTUATION),
        is_obfuscated or collapsed != word,
    )


def expected_dense_features(text, lexicon):
    def count_in_window(flags, center, radius):
        return sum(flags[max(0, center - radius) : center + radius + 1])

    words = words_of(text)
    normalized = [deobfuscate_word(word)[0] for word in words]
    scores = [
        max(lexicon.get(f"{word}."[:length], 0) for length in (3, 4, 5, 6, None))
        for word in normalized
    ]
    insult_mask, pronoun_mask = (
        [word in terms for word in normalized]
        for terms in (toxicity.INSULTS, toxicity.SECOND_PERSON_PRONOUNS)
    )
    toxic_mask = [
        is_insult or score >= 0.65 for is_insult, score in zip(insult_mask, scores)
    ]
    hits = [
        sum(insult_mask),
        *(
            sum(score >= threshold for score in scores)
            for threshold in (0.45, 0.65, 0.85)
        ),
    ]
    hits.append(
        sum(count_in_window(pronoun_mask, i, 4) > 0 for i in np.flatnonzero(toxic_mask))
    )
    style = [
        sum(pronoun_mask),
        sum(bool(regex.search(r"\p{Lu}\p{Lu}", word)) for word in words),
    ]
    style += [
        sum(map(text.count, "!?")),
        sum(map(text.count, "*#@$%&")),
        sum(deobfuscate_word(word)[1] for word in words),
    ]
    max_window_hits = max(
        (count_in_window(toxic_mask, i, 25) for i in np.flatnonzero(toxic_mask)),
        default=0,
    )
    return [
        max(scores, default=0),
        max_window_hits,
        *hits,
        *(count / max(len(words), 1) for count in hits + style),
    ]


def test_dense_features():
    term_scores = {"grox": 0.9, "snarl.": 0.7, "bade": 0.5}
    lexicon = toxicity.Lexicon(
        pa.array(list(term_scores), pa.large_string()),
        np.array(list(term_scores.values())),
    )
    expected = [expected_dense_features(text, term_scores) for text in TEXTS]
    assert expected[0][:7] == [0.9, 5, 4, 1, 1, 1, 1]
    np.testing.assert_allclose(
        toxicity.extract_dense_features(pa.array(TEXTS), lexicon), expected
    )
