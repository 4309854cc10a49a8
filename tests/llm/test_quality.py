"""Test quality counts against a Python reference and the line CRF against brute-force search."""

import random
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest

from backtrail.llm.line_crf import LineModel, forward_backward, fit_crf, misfit, viterbi
from backtrail.llm.quality import (
    PRIOR_MODEL,
    content_text,
    fit_line_model,
    evaluate_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.mark.parametrize("lines", range(1, 8))
def test_viterbi_and_marginals_match_brute_force(lines):
    rng = np.random.default_rng(lines)
    margins = rng.normal(size=lines)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product([0, 1], repeat=lines)))
    scores = [
        path @ margins + sum(transitions[step] for step in pairwise(path))
        for path in paths
    ]
    path_probs = np.exp(scores) / np.exp(scores).sum()
    marginals, transition_counts, log_z = forward_backward(
        margins, transitions, np.arange(lines)
    )
    assert log_z == pytest.approx(np.logaddexp.reduce(scores))
    assert viterbi(margins.tolist(), transitions.tolist()) == list(
        paths[np.argmax(scores)]
    )
    assert marginals == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (np.diff(paths) > 0).sum(axis=1)
    )


def test_viterbi_breaks_ties_in_favor_of_content():
    assert viterbi([0.0, 0.0, 0.0], [[0.0, 0.0], [0.0, 0.0]]) == [True] * 3


def test_loss_and_gradient_match_reference_on_unsplit_documents():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 40, 41, 41, 341])
    features = rng.normal(size=(341, 3))
    labels = rng.integers(0, 2, 341)

    def reference_loss(parameters):
        margins = features @ parameters[:3]
        transitions = parameters[3:].reshape(2, 2)
        loss = 0
        for lines in filter(None, (range(*span) for span in pairwise(offsets))):
            alpha = np.array([0, margins[lines[0]]])
            for line in lines[1:]:
                alpha = np.logaddexp.reduce(alpha[:, None] + transitions) + [
                    0,
                    margins[line],
                ]
            transition_score = sum(
                transitions[pair] for pair in pairwise(labels[lines])
            )
            loss += (
                np.logaddexp(*alpha) - labels[lines] @ margins[lines] - transition_score
            )
        return loss

    x = rng.normal(size=7)
    gradient = [
        (reference_loss(x + dx) - reference_loss(x - dx)) / 2e-5
        for dx in 1e-5 * np.eye(7)
    ]
    assert misfit(features, labels, offsets, x)[0] == pytest.approx(
        [reference_loss(x), *gradient]
    )


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 600), 8)
    features = (2 * labels - 1 + rng.normal(0, 1.3, len(labels)))[:, None]
    initial = LineModel(np.zeros(1), np.zeros((2, 2)))
    model = fit_crf(
        partial(misfit, features[:2400], labels[:2400], np.arange(0, 2401, 60)), initial
    )
    decoded = viterbi(
        (features[2400:] @ model.weights).tolist(), model.transitions.tolist()
    )
    assert (
        np.mean(decoded == labels[2400:])
        > np.mean((features[:, 0] > 0) == labels) + 0.08
    )


def test_quality_counts_match_reference(corpus):
    rng, parts = random.Random(0), ["a", "b", "é|", "#", " ", " ", " ", "\n", "\r", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(400_000, 0),
        generate_prose(49, 1),
        generate_prose(50, 1),
    ]
    quality_df = evaluate_quality(corpus(texts, n_words="clashes", kept=7))
    for doc_id, *counts, failed, kept in collect_sorted_rows(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    ):
        assert tuple(counts) == plain.quality_counts(texts[doc_id])
        assert failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (failed and kept)


def test_boilerplate_lines_are_marked_and_can_be_removed(corpus):
    body = generate_prose(90, 0)
    page = f"Home | News | Shop\nSign in\n\n{body}\nSubscribe to our newsletter\n© 2020"
    menu = " | ".join(words(200, 1)) + f"\n{generate_prose(30, 2)}"
    quality_df = evaluate_quality(corpus([page, menu])).withColumn(
        "content", content_text()
    )
    assert collect_sorted_rows(quality_df, "kept", "content") == [
        (False, generate_prose(30, 2)),
        (True, body),
    ]


def test_training_labels_override_prior_model(corpus):
    def make_numeric_text(seed):
        return "\n".join(
            f"{word} {seed}{n} 1{n} 2{n}" for n, word in enumerate(words(30, seed))
        )

    texts = [
        make_numeric_text(n) if n % 2 else generate_prose(120, n).upper()
        for n in range(40)
    ]
    docs = corpus([*texts, None, "x"], quality=[*[0, 1] * 20, 1, None])
    holdout_docs = corpus([make_numeric_text(99), generate_prose(120, 99).upper()])
    for model, kept in ((PRIOR_MODEL, False), (fit_line_model(docs, docs), True)):
        assert collect_sorted_rows(
            evaluate_quality(holdout_docs, model), "doc_id", "kept"
        ) == [(0, kept), (1, False)]


def test_empty_tables_and_blank_documents(corpus):
    assert fit_line_model(corpus([]), corpus([], quality=1)) is PRIOR_MODEL
    assert evaluate_quality(corpus([])).collect() == []
    blank_docs = corpus([None, "\n"], quality=1)
    quality_df = evaluate_quality(blank_docs, fit_line_model(blank_docs, blank_docs))
    assert collect_sorted_rows(quality_df, "is_content", "content_share") == [
        ([False], 0),
        ([False, False], 0),
    ]
