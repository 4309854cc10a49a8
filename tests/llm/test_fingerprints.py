"""Test that signature collision rates match the weighted Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from backtrail.llm.fingerprints import (
    compute_fingerprints,
    signature_similarity,
    compute_weighted_minhash,
    signature_to_hex,
)
from tests.compare import collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, words


def agreement(signatures, left_id, right_id):
    return np.mean(np.equal(signatures[left_id], signatures[right_id]))


def test_collision_rate_reflects_term_frequencies(corpus):
    texts = []
    for seed in range(150):
        repeated_words, base_words = words(4, seed), words(20, -seed - 1)
        texts += [
            " ".join(base_words + repeated_words * repeats)
            for repeats in (2, 2 + seed % 30)
        ]
    signatures = dict(compute_fingerprints(corpus(texts)).collect())
    errors = [
        agreement(signatures, n, n + 1) - plain.weighted_jaccard(*texts[n : n + 2])
        for n in range(0, len(texts), 2)
    ]
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < 0.07


@pytest.mark.parametrize(
    "weights", [((0.3, 2.5, 1.0), (0.9, 1.0, 1.0)), ((1, 1, 40), (7, 1, 25))]
)
def test_real_valued_weights(spark, weights):
    rows = [
        (
            2 * trial + side,
            [(3 * trial + n, float(weight)) for n, weight in enumerate(vector)],
        )
        for trial in range(2000)
        for side, vector in enumerate(weights)
    ]
    df = spark.createDataFrame(
        rows, "id long, terms array<struct<term long, weight double>>"
    )
    signatures = dict(
        compute_weighted_minhash(df, col("terms"), ["id"], samples=8).collect()
    )
    rate = np.mean([agreement(signatures, n, n + 1) for n in range(0, len(rows), 2)])
    assert rate == pytest.approx(
        np.minimum(*weights).sum() / np.maximum(*weights).sum(), abs=0.015
    )


def test_edge_case_rows(corpus):
    long_text = generate_prose(50_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text[: len(long_text) // 2] + generate_prose(25_000, 1),
        "one",
        "x",
    ]
    ids = [*range(len(texts) - 2), 3, None]
    signatures = dict(
        compute_fingerprints(corpus(texts, ids, term=1, signature=2)).collect()
    )
    long_text_id = len(EDGE_CASE_TEXTS)
    assert signatures.keys() == set(ids)
    assert signatures[0] == signatures[1] == signatures[2] != signatures[3]
    assert signatures[long_text_id] == signatures[long_text_id + 1]
    assert 0.2 < agreement(signatures, long_text_id, long_text_id + 2) < 0.7
    assert compute_fingerprints(corpus([])).collect() == []


def test_signature_hex_encoding_and_similarity(spark):
    left = lit([-1, 10, 3, 4])
    right = lit([-1, 0, 3, 4])
    assert collect_sorted_rows(
        spark.range(1).select(signature_to_hex(left), signature_similarity(left, right))
    ) == [("ffffffff0000000a0000000300000004", 0.75)]
