import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from afterbell.llm.license_templates import TEMPLATES
from afterbell.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LICENSE_TEMPLATES = dict(reversed(TEMPLATES))
# Full license texts shipped with Debian, mapped from file name to expected license ID.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def bigrams(text):
    words = re.findall(
        r"[a-z0-9]+",
        text.lower().replace("licence", "license").replace("https", "http"),
    )
    return set(zip(words, words[1:]))


def test_detects_embedded_notices_and_scores_match_brute_force(spark):
    commented = (
        LICENSE_TEMPLATES["MIT"]
        .replace("\n", "\n * ")
        .replace("merge, ", "")
        .replace("THE AUTHORS", "EXAMPLE LTD")
    )
    cases = {
        1: (commented, ["MIT"]),
        2: (LICENSE_TEMPLATES["BSD-3-Clause"], ["BSD-3-Clause"]),
        3: (LICENSE_TEMPLATES["BSD-2-Clause"].upper(), ["BSD-2-Clause"]),
        4: ("licensed under the “Apache Licence”, version 2.0", ["Apache-2.0"]),
        5: (
            "All rights reserved.\nLicensed under CC BY-NC 4.0.",
            ["Proprietary", "CC-BY-NC-4.0"],
        ),
        6: (
            f"{LICENSE_TEMPLATES['GPL-2.0']}\n\n{LICENSE_TEMPLATES['ISC']}",
            ["GPL-2.0", "ISC"],
        ),
        7: (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        8: (
            "She was released under the terms of the treaty, with all rights intact.",
            [],
        ),
        9: (
            "Released under the MIT License. Released under the MIT License.",
            ["MIT", "MIT"],
        ),
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 3000)}\n{notice} {generate_text(0, 30)}"
        for doc_id, (notice, _) in cases.items()
    }
    actual = scan_licenses(
        documents(
            spark,
            [
                *texts.items(),
                (20, "All rights"),
                (21, "reserved"),
                *make_edge_case_rows(),
            ],
        )
    ).collect()
    assert len(actual) == len(texts) + 2 + len(make_edge_case_rows())
    for row in actual:
        assert [match.license for match in row.matches] == cases.get(
            row.doc_id, ("", [])
        )[1], row.doc_id
        grants = [
            match for match in row.matches if match.license != "Proprietary"
        ] or row.matches
        assert (row.dice, row.license) == max(
            ((match.dice, match.license) for match in grants), default=(0, None)
        )
        for match in row.matches:
            span_bigrams = bigrams(
                texts[row.doc_id].encode()[match.start : match.end].decode()
            )
            best_score = max(
                2
                * len(span_bigrams & bigrams(text))
                / (len(span_bigrams) + len(bigrams(text)))
                for _, text in TEMPLATES
            )
            assert match.dice == pytest.approx(best_score)


def dice_coefficient(passage, license_id):
    passage_bigrams = bigrams(passage)
    template_bigrams = bigrams(LICENSE_TEMPLATES[license_id])
    return (
        2
        * len(passage_bigrams & template_bigrams)
        / (len(passage_bigrams) + len(template_bigrams))
    )


def test_detects_license_with_long_copyright_holder_name(spark):
    def with_holder(
        name,
        holder="Example Valley National Research Laboratory, U.S. Dept. for Made-Up Energy",
    ):
        return re.sub(
            "THE COPYRIGHT HOLDERS?|the copyright holder|THE AUTHORS?",
            holder,
            LICENSE_TEMPLATES[name],
        )

    cases = [
        [("BSD-3-Clause", with_holder("BSD-3-Clause"))],
        [("BSD-2-Clause", with_holder("BSD-2-Clause"))],
        [
            (
                "BSD-3-Clause",
                with_holder("BSD-3-Clause", generate_text(1, 45).replace("ä", "a")),
            )
        ],
        [("BSD-2-Clause", with_holder("BSD-2-Clause", "la " * 500))],
        [
            ("MIT", LICENSE_TEMPLATES["MIT"]),
            ("BSD-2-Clause", with_holder("BSD-2-Clause")),
            ("ISC", with_holder("ISC")),
        ],
        [("BSD-2-Clause", with_holder("BSD-2-Clause"))] * 3,
        [
            (
                "MIT",
                LICENSE_TEMPLATES["MIT"].replace("merge, ", "")
                + f"\n{generate_text(2, 9)}",
            )
        ]
        * 2,
    ]
    texts = [
        "\n\n".join(
            [
                generate_text(3, 50),
                *(notice for _, notice in notices),
                generate_text(4, 50),
            ]
        )
        for notices in cases
    ]
    split_notices = with_holder(
        "BSD-2-Clause", generate_text(5, 300)
    ), *LICENSE_TEMPLATES["BSD-2-Clause"].split("THE COPYRIGHT HOLDERS")
    actual = sorted(
        scan_licenses(
            documents(spark, list(enumerate([*texts, *split_notices])))
        ).collect()
    )
    assert [row.license for row in actual[len(texts) :]] == [None] * 3
    for row, text, notices in zip(actual, texts, cases):
        assert [match.license for match in row.matches] == [
            name for name, _ in notices
        ], row.doc_id
        for match, (name, notice) in zip(row.matches, notices):
            assert match.dice == pytest.approx(
                dice_coefficient(text.encode()[match.start : match.end].decode(), name)
            )
            assert match.dice >= dice_coefficient(notice, name) - 1e-9


def test_license_grant_takes_precedence_over_all_rights_reserved_header(spark):
    header = (
        f"Copyright 2020 Example Ltd. All rights reserved.\n{generate_text(1, 20)}\n"
    )
    df = documents(
        spark,
        [(1, header + LICENSE_TEMPLATES["MIT"].replace("merge, ", "")), (2, header)],
    )
    assert dict(scan_licenses(df).select("doc_id", "license").collect()) == {
        1: "MIT",
        2: "Proprietary",
    }


@pytest.mark.skipif(
    not all((SYSTEM_LICENSE_DIR / name).exists() for name in SYSTEM_LICENSES),
    reason="needs Debian's texts",
)
def test_identifies_full_license_texts(spark):
    df = documents(
        spark,
        list(
            enumerate(
                (SYSTEM_LICENSE_DIR / name).read_text() for name in SYSTEM_LICENSES
            )
        ),
    )
    assert [row.license for row in sorted(scan_licenses(df).collect())] == list(
        SYSTEM_LICENSES.values()
    )


def test_tie_between_two_licenses_returns_null(spark):
    templates = [
        ("A", "you may copy this text under rule one"),
        ("B", "you may copy this text under rule two"),
    ]
    df = documents(
        spark,
        [
            (1, "You may copy this text under rule"),
            (2, "you may copy this text under rule two"),
        ],
    )
    assert dict(scan_licenses(df, templates).select("doc_id", "license").collect()) == {
        1: None,
        2: "B",
    }


def test_detection_respects_stated_version_and_negation(spark):
    expected = {
        "This work is licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This work is licensed under the Apache License, Version 1.1.": "Apache-1.1",
        "This work is licensed under the Apache License. 3.5 million people use it.": "Apache",
        LICENSE_TEMPLATES["Apache-2.0"].replace("2.0", "1.1"): "Apache-1.1",
        LICENSE_TEMPLATES["BSD-2-Clause"].replace(
            "THE COPYRIGHT HOLDERS", "Example v2.5"
        ): "BSD-2-Clause",
        "SPDX-License-Identifier: MPL-1.1": "MPL-1.1",
        "SPDX-License-Identifier: Unlicense": "Unlicense",
        "This code is not licensed under the MIT License.": None,
        "This work is not licensed under the GNU Lesser General Public License, version 2.1.": None,
        "It isn’t being distributed under the ISC License.": None,
        "No longer licensed under the MIT License.\nAll rights reserved.": "Proprietary",
        "Do not sell. Licensed under the MIT License.": "MIT",
        "If not stated otherwise, this work is licensed under the MIT License.": "MIT",
    }
    actual = sorted(
        scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    )
    assert {text: row.license for text, row in zip(expected, actual)} == expected
    assert [(match.license, match.denied) for match in actual[8].matches] == [
        ("MIT", True)
    ]


def test_statement_detection_matches_exhaustive_span_search():
    rng = random.Random(0)
    template_bigrams = [
        (name, bigrams(text)) for name, text in TEMPLATES if len(text) < 200
    ]
    texts = []
    filler = "the code and all its data under any other license was made by us".split()
    for _, statement in (template for template in TEMPLATES if len(template[1]) < 200):
        for _ in range(3):
            words = statement.split()
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                filler, k=rng.randint(0, 1)
            )
            texts.append(
                " ".join([*rng.choices(filler, k=3), *words, *rng.choices(filler, k=3)])
            )

    def has_match(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        for span_bigrams in (
            set(zip(words[a:b], words[a + 1 : b]))
            for b in range(len(words) + 1)
            for a in range(b)
        ):
            scores = [
                (2 * len(span_bigrams & other) / (len(span_bigrams) + len(other)), name)
                for name, other in template_bigrams
            ]
            if (best_score := max(scores)[0]) >= 0.8 and len(
                {name for dice, name in scores if dice == best_score}
            ) == 1:
                return True
        return False

    actual = TemplateIndex(TEMPLATES).scan(pa.array(texts), 0.8)["matches"]
    expected = list(filter(has_match, texts))
    assert (
        100 < len(expected) < len(texts)
        and [text for text, matches in zip(texts, actual) if matches] == expected
    )
