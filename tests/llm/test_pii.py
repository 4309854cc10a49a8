"""Test PII detection and redaction. All names, numbers and secrets are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from backtrail.llm.pii import estimate_accuracies, detect_pii, fit_span_model, redact
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

REDACTIONS = {
    "😀é write to jo.doe+x@mail.example.org, now": "😀é write to [EMAIL], now",
    "a@b.cc_d@e.ff": "[EMAIL][EMAIL]",
    "from 10.0.0.255 but not 10.0.0.256": "from [IP] but not 10.0.0.256",
    "4111 1111 1111 1111 and order 4111111111111112": "[CARD] and order 4111111111111112",
    "+1 (212) 555-0100 or +1 23": "[PHONE] or +1 23",
    "+4222222222222 is both": "[PHONE] is both",
    "Please call (212) 555-0100 today": "Please call [TELEPHONE] today",
    "my SSN is 078-05-1120.": "my SSN is [SSN].",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
    "not DE88 3704 0044 0532 0130 00 though": None,
    "jo [at] example [dot] org": "[MAILBOX]",
    "born on 1980-02-03, released 1999-01-01": "born on [BIRTHDATE], released 1999-01-01",
    'token = "made0up1for2the3test" x=abcdefgh': 'token = "[SECRET]" x=abcdefgh',
    "password=abc4111111111111111xyzSECRETPART": "password=[SECRET]",
    "password=changeme": None,
    "We met Mary Smith and Dr. Quorn in New York City.": (
        "We met [NAME] and Dr. [NAME] in New York City."
    ),
    "she lives at 12 Maple Grove Road now": "she lives at [ADDRESS] now",
    "Licensed under the Apache License, Version 2.0.": None,
    "Paul Paul Paul Paul": None,
    generate_prose(300, 0): None,
}
LONG_TEXTS = [
    "7" * 200_000,
    "a" * 200_000 + " @",
    "x@" + "y." * 50_000,
    "a@b.cc 1.2.3.4 " * 5000,
]


def make_fuzz_texts():
    rng = random.Random(0)
    fragments = [
        *"0179..  --+@(a_é😀\n",
        "255",
        "256",
        "0001",
        "4111111111111111",
        "a@b.c",
        "1.2.",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]


@pytest.fixture(scope="module")
def found(corpus):
    model = fit_span_model(corpus([*REDACTIONS, *EDGE_CASE_TEXTS]))
    docs = corpus(
        [*REDACTIONS, *EDGE_CASE_TEXTS, *LONG_TEXTS, *make_fuzz_texts()],
        spans=1,
        kind="clashes",
    )
    spans_df = detect_pii(docs, model)
    rows = spans_df.withColumn("redacted", redact(col("text"), col("spans"))).collect()
    return {row.text: row for row in rows}


def test_base_spans_match_reference_patterns(found):
    for text in found.keys() - set(LONG_TEXTS[:2]):
        base_spans = [tuple(span)[:3] for span in found[text].spans if span.is_base]
        assert base_spans == plain.reference_pii_spans(text), text


@pytest.mark.parametrize("text", REDACTIONS, ids=lambda text: text[:24])
def test_redaction(found, text):
    assert found[text].redacted == (REDACTIONS[text] or text)


def test_edge_case_and_very_long_texts(found):
    assert all(
        found[text].redacted == text for text in [*EDGE_CASE_TEXTS, *LONG_TEXTS[:2]]
    )
    assert found[LONG_TEXTS[3]].redacted == "[EMAIL] [IP] " * 5000
    assert (found[None].spans, found[None].kind) == ([], "clashes")


def test_estimates_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_accuracies(*patterns, np.full(4, 0.7)) == pytest.approx(
        accuracies, abs=0.02
    )


def test_detects_pii_in_each_duplicate_row(corpus):
    docs = corpus(["to a@b.cc"] * 3, [1, 1, None])
    actual = detect_pii(docs, fit_span_model(docs)).select("spans.start").collect()
    assert actual == [([3],)] * 3


def test_empty_table(corpus):
    assert detect_pii(corpus([]), fit_span_model(corpus([]))).collect() == []
