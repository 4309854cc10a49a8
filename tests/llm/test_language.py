"""Test language identification on synthetic languages."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from backtrail.llm.language import (
    fit_language_model,
    identify_language,
    fit_and_identify_languages,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

STYLES = {"north": "one", "south": "two", "east": "two"}


@pytest.fixture(scope="module")
def model(corpus):
    """Fit a model in which language "two" uses two scripts with disjoint alphabets."""
    rows = [
        (generate_prose(5 + n, n, style), lang)
        for style, lang in STYLES.items()
        for n in range(60)
    ]
    rows += (
        [rows[0]] * 50
        + [(text, None) for text in EDGE_CASE_TEXTS]
        + [(None, "mute"), ("1", "mute")]
    )
    return fit_language_model(
        corpus([text for text, _ in rows], lang=[lang for _, lang in rows])
    )


def test_identifies_language_of_unseen_texts(corpus, model):
    sizes = (6, 40, 30_000)
    rows = [
        (generate_prose(n, 900 + n, style), lang)
        for style, lang in STYLES.items()
        for n in sizes
    ]
    docs = corpus([text for text, _ in rows], lang="misleading", score="clashes")
    predictions = identify_language(docs, model).sort("doc_id").collect()
    assert model.languages == ("one", "two")
    assert [row.language for row in predictions] == [lang for _, lang in rows]
    assert all(0.2 < row.score <= 1 and not row.rejected for row in predictions)


def test_language_has_centroid_per_script(corpus, model):
    texts = [generate_prose(2000, 1, style) for style in ("south", "east")]
    assert (
        min(collect_sorted_rows(identify_language(corpus(texts), model), "score"))[0]
        > 0.85
    )


def test_unknown_languages_and_texts_without_letters_are_undetermined(corpus, model):
    english_text = (
        "The quick brown fox jumps over the lazy dog while we keep quiet by the fire. "
        * 3
    )
    result_df = identify_language(
        corpus([english_text, "日本語", None, "", "12 ½ !?"]), model
    )
    rows = result_df.sort("doc_id").collect()
    assert all(row.rejected and row.language == "und" for row in rows)
    assert all(row.nearest_language in model.languages for row in rows[:2])
    assert [(row.nearest_language, row.score) for row in rows[2:]] == [("und", 0)] * 3


def test_untrained_model_predicts_undetermined(corpus):
    untrained = fit_language_model(corpus([], lang="none"))
    assert set(
        collect_sorted_rows(
            identify_language(corpus(EDGE_CASE_TEXTS), untrained), "language"
        )
    ) == {("und",)}
    assert identify_language(corpus([]), untrained).collect() == []


def ngram_counts(text):
    padded = f" {' '.join(re.findall(r'[a-zа-я]+', text.lower()))} "
    counts = Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for char in padded[start : start + 4]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return counts


def normalize_vector(vector):
    norm = math.hypot(*vector.values())
    return Counter({key: value / norm for key, value in vector.items()})


def test_scores_match_cosine_similarity_and_ignore_held_out_labels(corpus):
    train_rows = [
        (generate_prose(30, n, style), style) for style in STYLES for n in (1, 2, 3, 3)
    ]
    held_out_rows = [
        (generate_prose(9, 7, style), "misleading") for style in [*STYLES, "east"]
    ]
    texts, langs = map(list, zip(*train_rows, *held_out_rows))
    doc_freq = Counter(key for text, _ in train_rows for key in ngram_counts(text))

    def vectorize(text):
        counts = ngram_counts(text)
        idf = {
            key: math.log1p((len(train_rows) + 1) / (doc_freq[key] + 1))
            for key in counts
        }
        return normalize_vector(
            {key: count**0.75 * idf[key] for key, count in counts.items()}
        )

    texts_by_style = {
        style: {text for text, label in train_rows if label == style}
        for style in STYLES
    }
    centroids = {
        style: normalize_vector(sum(map(vectorize, style_texts), Counter()))
        for style, style_texts in texts_by_style.items()
    }
    result_df = fit_and_identify_languages(
        corpus(texts, lang=langs), col("doc_id") < len(train_rows), 1
    )
    for n, language, score in collect_sorted_rows(
        result_df, "doc_id", "nearest_language", "score"
    ):
        vector = vectorize(texts[n])
        best = max(
            (sum(vector[key] * c[key] for key in vector), name)
            for name, c in centroids.items()
        )
        assert (score, language) == (pytest.approx(best[0], abs=1e-5), best[1])


def test_many_languages_with_ties_across_passes(corpus):
    texts = ["".join(chr(0x4E00 + 5 * n + k) for k in range(5)) for n in range(300)]
    texts[7] = texts[299] = texts[3]
    docs = corpus(texts, lang=[f"l{n:03}" for n in range(300)])
    predictions = collect_sorted_rows(
        fit_and_identify_languages(docs, lit(True)), "doc_id", "language"
    )
    assert predictions == [
        (n, f"l{texts.index(text):03}") for n, text in enumerate(texts)
    ]
