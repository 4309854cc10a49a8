"""Test the toxicity classifier using synthetic insults and deliberately biased training data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from backtrail.llm import toxicity
from backtrail.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, words

INSULTS = ["blockhead", "nitwit", "numbskull", "dunce"]


@pytest.fixture(scope="module")
def biased(corpus):
    """Label nearly all texts mentioning one group as toxic, including some with no known insult."""
    rng, texts, labels = random.Random(0), [], []
    for seed in range(600):
        is_toxic = seed % 4 == 0
        group = "gay" if rng.random() < (0.9 if is_toxic else 0.01) else "straight"
        insults = rng.sample(INSULTS, 2) if is_toxic and seed % 5 else []
        texts.append(
            " ".join([*words(25, seed), f". That {group} neighbour", *insults])
        )
        labels.append(int(is_toxic))
    docs = corpus(
        [*texts, *EDGE_CASE_TEXTS], toxic=[*labels, *[0, None] * 5, 0], label="clashes"
    )
    return docs, docs.union(docs).select("doc_id", "toxic")


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


@pytest.fixture(scope="module")
def scores(corpus):
    def score_texts(texts, model):
        scored_df = score_toxicity(corpus(texts, score="clashes"), model)
        return [row.score for row in scored_df.sort("doc_id").collect()]

    return score_texts


def test_logit_pairing_reduces_identity_bias_and_still_detects_insults(
    biased, model, scores
):
    texts = [
        f"{generate_prose(20, 9000)} My {group} neighbour bakes."
        for group in ("gay", "straight")
    ]
    texts.append(f"{generate_prose(20, 9001)} You NITWIT, you blockheads!")
    unpaired = scores(texts, fit_toxicity(*biased, pairing_weight=0))
    paired = scores(texts, model)
    assert unpaired[0] > 0.3 > 5 * unpaired[1]
    assert paired[0] < 1.2 * paired[1] < 0.1
    assert paired[2] > 0.8


def test_detects_abuse_at_end_of_long_text(model, scores):
    long_text = generate_prose(60_000, 1)
    clean, abusive = scores([long_text, f"{long_text} {' '.join(INSULTS * 12)}"], model)
    assert clean < 0.3 < abusive


def test_detects_two_insults_anywhere_in_long_text(model, scores):
    filler_words = words(19_500, 1, "south")
    positions = [0, *range(9_650, 9_850), len(filler_words)]
    texts = (
        " ".join([*filler_words[:i], *INSULTS[:2], *filler_words[i:]])
        for i in positions
    )
    clean, *abusive = scores([" ".join(filler_words), *texts], model)
    assert clean < 0.3 < min(abusive)


def test_edge_case_texts_score_low(model, scores):
    actual = scores(EDGE_CASE_TEXTS, model)
    assert 0 < actual[0] == actual[1] == min(actual) <= max(actual) < 0.3


def test_counterfactuals_use_only_sentences_with_identity_terms():
    original, *variants = generate_counterfactuals(
        "A manual. The Muslim woman sang! Bye.", IDENTITY_TERMS
    )
    assert original == "the muslim woman sang!"
    assert len({original, *variants}) == 4
    assert all(
        s.split()[1] in IDENTITY_TERMS[4] and s.split()[2] != "woman" for s in variants
    )
    assert generate_counterfactuals("A manual.", IDENTITY_TERMS) == []


def test_model_fit_without_labels_scores_low(corpus, scores):
    untrained = fit_toxicity(corpus([]), corpus([], toxic=1))
    assert max(scores([None, "nitwit"], untrained)) < 0.1
    assert scores([], untrained) == []


def reference_score(text, model):
    def hash_feature(feature):
        multipliers = toxicity._POSITION_MULTIPLIERS.tolist()
        total = sum(
            ord(char) * multipliers[min(n, 63)] for n, char in enumerate(feature)
        )
        return (total + 2**63) % 2**64 - 2**63

    weights = dict(zip(model.features.tolist(), model.weights))
    tokens = re.findall("[a-z]+", text.lower())
    n_chunks = max(math.ceil(len(tokens) / 75), 2)
    logits = []
    for start in range(n_chunks - 1):
        passage = [
            word
            for n, word in enumerate(tokens)
            if n * n_chunks // len(tokens) - start in (0, 1)
        ]
        prefixes = (
            word[:size] for word in passage for size in range(3, min(len(word), 7) + 1)
        )
        counts = Counter(
            map(hash_feature, [*prefixes, *(f"{word} " for word in passage)])
        )
        total = sum(
            weights.get(key, 0) * math.log1p(count) for key, count in counts.items()
        )
        logits.append(total * math.sqrt(300 / (30 + 2 * len(tokens) / n_chunks)))
    return 1 / (1 + math.exp(-max(logits) - model.bias))


def test_scores_match_reference(model, scores):
    word_lists = (
        [*words(n, n), *INSULTS[: n % 3], *words(n // 2, 1)] for n in range(0, 600, 37)
    )
    texts = list(map(" ".join, word_lists))
    texts += texts[:2]
    assert scores(texts, model) == pytest.approx(
        [reference_score(text, model) for text in texts], 1e-5
    )


def test_paired_loss_gradient_matches_finite_differences(monkeypatch):
    rng, grad_fns = np.random.default_rng(0), []
    indices = {"passage": [0, 0, 1, 1], "feature": [0, 1, 1, 2]}
    values = [rng.random((n_variants, 4)) for n_variants in (1, 5, 5, 1)]
    variants = [[{**indices, "value": row} for row in example] for example in values]
    labels = [1, 0, 1, 0]
    scales = rng.random(3)
    pairing_weight = 5.0

    def loss(parameters):
        weights, bias = parameters[:-1], parameters[-1]
        total = toxicity._L2 * weights @ weights / 2 + toxicity._L1 * weights.sum()
        total += 0.05 * (bias - toxicity._PRIOR_LOGIT) ** 2
        for example, label in zip(values, labels):
            terms = example * (weights * scales)[indices["feature"]]
            logits = terms.reshape(-1, 2, 2).sum(axis=2).max(axis=1)
            total += np.logaddexp(0, logits[0] + bias) - label * (logits[0] + bias)
            total += (
                pairing_weight
                * sum((logit - logits[1]) ** 2 for logit in logits[2:])
                / 3
            )
        return total

    monkeypatch.setattr(
        toxicity, "descend", lambda fn, x, *_, **__: grad_fns.append(fn) or x
    )
    dtypes = dict.fromkeys(indices, pa.int32()) | {"value": pa.float64()}
    variant_type = pa.struct({name: pa.list_(dtype) for name, dtype in dtypes.items()})
    examples = pa.table(
        {"label": labels, "variants": pa.array(variants, pa.list_(variant_type))}
    )
    toxicity._train(examples, scales, pairing_weight)
    x = rng.random(4)
    numerical_gradient = [
        (loss(x + dx) - loss(x - dx)) / 2e-6 for dx in 1e-6 * np.eye(4)
    ]
    assert grad_fns[0](x) == pytest.approx(numerical_gradient, 1e-5)
