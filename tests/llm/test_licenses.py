"""Test license detection against known examples and brute-force Dice scores for every template."""

import random
from itertools import combinations, pairwise

import pytest

from backtrail.llm.license_templates import LICENSE_TEXTS, LicenseTemplate
from backtrail.llm.licenses import scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, words

COMMENTED_GPL_TEXT = "\n".join(
    f"# {line}" for line in LICENSE_TEXTS["GPL-2.0"].splitlines()
)
CREATIVE_COMMONS_TEMPLATE = (
    "This work is licensed under a Creative Commons Attribution{} International License"
)
EXAMPLES = {
    f"{generate_prose(40_000, 0)}\nReleased under the MIT licence.": ["MIT"],
    f"LICENSED UNDER CC BY-NC 4.0\n{generate_prose(90, 1)}": ["CC-BY-NC-4.0"],
    f"Copyright (c) 2020 A. Holder\n{LICENSE_TEXTS['BSD-3-Clause']}": ["BSD-3-Clause"],
    LICENSE_TEXTS["BSD-2-Clause"].replace("COPYRIGHT HOLDER", "AUTHOR"): [
        "BSD-2-Clause"
    ],
    f"{COMMENTED_GPL_TEXT}\n\n{generate_prose(500, 2)}": ["GPL-2.0"],
    "© 2021 A. Holder. All rights reserved.\nSPDX-License-Identifier: Apache-2.0": [
        "Apache-2.0",
        "LicenseRef-All-Rights-Reserved",
    ],
    CREATIVE_COMMONS_TEMPLATE.format("-NoDerivatives 4.0"): ["CC-BY-ND-4.0"],
    CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-NoDerivatives 4.0"): [
        "CC-BY-NC-ND-4.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-ShareAlike 4.0"): [
        "CC-BY-NC-SA-4.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format(" 4.0").replace("International ", ""): [
        "CC-BY-4.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format("-NoDerivs 4.0"): [],
    CREATIVE_COMMONS_TEMPLATE.format(" 3.0"): [],
    "This work is licensed under the SSPL": [],
    "Licensed under the GNU General Public License": [],
    LICENSE_TEXTS["GPL-2.0"].replace("version 2", "version 1"): [],
    "The prisoner was\nreleased under the\nterms of the amnesty.": [],
    "The bar was licensed under the old law.": [],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def test_detects_expected_licenses(corpus):
    docs = corpus([*EXAMPLES, None], license="clashes", dice="too")
    rows = scan_licenses(docs).sort("doc_id").collect()
    assert [row.licenses for row in rows] == [*EXAMPLES.values(), []]
    assert all(row.license == min(row.licenses, default=None) for row in rows)
    assert all(row.dice >= 0.8 if row.licenses else row.dice == 0 for row in rows)


def test_detects_inline_and_multiline_licenses_in_long_text(corpus):
    spaced_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("\n2.", "\n\n2.")
        .replace("\n3.", "\n\n3.")
    )
    # The copyright holder is fictitious.
    expected_by_notice = {
        **{text.strip(): [name] for name, text in LICENSE_TEXTS.items()},
        spaced_bsd: ["BSD-3-Clause"],
        "Released under the MIT License.\n": ["MIT"],
        "This work is licensed under\nCC BY-NC 4.0": ["CC-BY-NC-4.0"],
        f"\nCopyright (c) 2020 A. Holder {' '.join(LICENSE_TEXTS['MIT'].split())}": [
            "MIT"
        ],
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0": [
            "Apache-2.0",
            "MIT",
        ],
        f"{LICENSE_TEXTS['GPL-2.0'].strip()} {LICENSE_TEXTS['GPL-3.0'].strip()}": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        "Released under the ISC License. " * 5000: ["ISC"],
        "the money was distributed under the terms of the will": [],
        "This work is licensed under CC BY 3.0": [],
    }
    texts = [
        f"{generate_prose(310, 3)} {notice} {generate_prose(310, 4)}"
        for notice in expected_by_notice
    ]
    rows = scan_licenses(corpus(texts)).sort("doc_id").collect()
    assert [row.licenses for row in rows] == list(expected_by_notice.values())
    assert all(row.dice == 1 for row in rows if row.licenses)


def test_edited_license_outranks_shorter_license_it_contains(corpus):
    # The copyright holders are fictitious.
    holders = ("name of Acme", f"name of {' '.join(words(30, 5))}")
    edited = [
        LICENSE_TEXTS["BSD-3-Clause"].replace("name of the copyright holder", h)
        for h in holders
    ]
    texts = [
        f"{generate_prose(1000, 3)} {text.strip()} {generate_prose(1000, 4)}"
        for text in edited
    ]
    for row, text in zip(scan_licenses(corpus(texts)).sort("doc_id").collect(), edited):
        assert row.licenses == ["BSD-3-Clause"]
        assert row.dice == pytest.approx(
            plain.dice(text, LICENSE_TEXTS["BSD-3-Clause"])
        )


def contains_license_name(template, bigrams):
    name_bigrams = {
        bigram for phrase in template.naming for bigram in pairwise(phrase.split())
    }
    return name_bigrams & set(pairwise(template.text.split())) <= set(bigrams)


def window_matches(text, templates, threshold):
    """Score all windows and yield (negated Dice, license) for the best non-overlapping matches."""
    text_bigrams = list(pairwise(text.split()))
    candidates = []
    selected = []
    bigrams_by_license = {
        t.license: list(pairwise(t.text.split())) for t in templates if " " in t.text
    }
    templates_by_license = {template.license: template for template in templates}
    for name, bigrams in bigrams_by_license.items():
        distinctive = {
            b
            for b in bigrams
            if 2 * sum(b in other for other in bigrams_by_license.values())
            <= len(bigrams_by_license)
        }
        for start, end in combinations(range(len(text_bigrams) + 1), 2):
            window = set(text_bigrams[start:end])
            if window & (distinctive or set(bigrams)) and contains_license_name(
                templates_by_license[name], window
            ):
                size = (
                    len(window)
                    if {bigrams[0], bigrams[-1]} <= window
                    else max(len(window), len(bigrams))
                )
                overlap = len(window & set(bigrams))
                dice = 2 * overlap / (size + len(bigrams))
                if (
                    dice >= threshold
                    and text_bigrams[start] in bigrams
                    and text_bigrams[end - 1] in bigrams
                ):
                    candidates.append((-overlap * dice, -dice, name, start, end))
    for _, neg_dice, name, start, end in sorted(candidates):
        if all(
            end <= other_start or other_end <= start
            for other_start, other_end in selected
        ):
            selected.append((start, end))
            yield neg_dice, name


def test_size_pruning_preserves_all_matches(corpus):
    rng, source_words = random.Random(0), words(60, 0)

    def random_excerpt():
        start = rng.randrange(20)
        segment = source_words[start : start + rng.randrange(40)]
        return " ".join(word for word in segment if rng.random() < 0.95)

    templates = [
        LicenseTemplate(
            f"L{n:02}", random_excerpt(), (" ".join(source_words[n : 2 * n]),)
        )
        for n in range(12)
    ]
    texts = [random_excerpt() for _ in range(300)]
    actual = collect_sorted_rows(
        scan_licenses(corpus(texts), templates, 0.6), "doc_id", "license", "dice"
    )
    for (_, name, dice), text in zip(actual, texts, strict=True):
        candidates = (
            t for t in templates if contains_license_name(t, pairwise(text.split()))
        )
        full_text_matches = [(-plain.dice(text, t.text), t.license) for t in candidates]
        neg_dice, best_license = min(
            [*full_text_matches, *window_matches(text, templates, 0.6)]
        )
        assert (name, dice) == (
            (best_license, pytest.approx(-neg_dice)) if -neg_dice >= 0.6 else (None, 0)
        )


def test_no_documents_or_no_templates(corpus):
    assert scan_licenses(corpus([])).collect() == []
    assert collect_sorted_rows(
        scan_licenses(corpus(["All rights reserved."]), []), "licenses"
    ) == [([],)]
