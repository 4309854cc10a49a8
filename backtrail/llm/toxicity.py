"""A toxicity classifier trained to avoid flagging text just for mentioning an identity group.

The model is a logistic regression over words and word prefixes. Training uses counterfactual logit
pairing (Garg et al. 2019): identity terms in the sentences of a labelled text are swapped, and any
change in score is penalised. Weights are non-negative, and a text's score is the maximum over its
passages. Passages are short and overlap by half, so a brief toxic span falls entirely within one,
and dilution by benign padding is bounded by the passage length.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    regexp_count,
    size,
    sort_array,
    xxhash64,
)

from backtrail.llm.batches import (
    Results,
    sizes_to_offsets,
    list_offsets,
    segment_ids,
    with_batch_results,
)
from backtrail.llm.training import descend, sample_labelled_texts, sigmoid
from backtrail.llm.words import SPACE, letter_code_points, generate_hash_multipliers
from backtrail.sources.scratch import scratch_scope, stage

# Terms for identity groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "straight", "lesbian", "bisexual", "homosexual", "heterosexual", "queer"),
    ("male", "female", "transgender", "trans", "cisgender", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "african", "european", "arab"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "canadian",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

PASSAGE_WORDS = 150

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_POSITION_MULTIPLIERS = generate_hash_multipliers(64, seed=6)
_FILTER_BITS = 18
_SENTENCE_END = re.compile(r"(?<=[.!?\n])\s")
_WORD = re.compile(r"\w+")
_IDENTITY_SWAPS = 3
# Minimum G statistic for selecting a feature, roughly p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.6
_L1, _L2, _STEPS = 0.5, 3.0, 400
_PRIOR_LOGIT = -3.0
_TEXTS_PER_BATCH = 200
# These round and per-text passage counts closely approximate a fit on all passages.
_ROUNDS, _PASSAGES_PER_ROUND = 2, 4


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected features, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    pairing_weight: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the texts of at most `max_examples` rows of `labels_df` (`doc_id`, `toxic` 0 or 1).

    Feature selection runs in Spark. Only a text's highest-scoring passage counts, so each round
    finds the top few under the latest weights and refits on all those found so far. Only these
    passages are collected to the driver, regardless of text length. `pairing_weight` scales the
    counterfactual penalty; 0 disables it. Without toxic examples, all texts get the same low score.
    """
    with scratch_scope():
        sample_df = stage(sample_labelled_texts(docs, labels_df, "toxic", max_examples))
        features, scales = _select_features(sample_df)
        train_df = sample_df.unionByName(stage(_build_non_toxic_passages(sample_df)))
        weight_history = [scales]
        for _ in range(_ROUNDS):
            weights, bias = _train(
                _select_most_toxic_passages(
                    train_df, features, weight_history, identity_terms
                ),
                scales,
                pairing_weight,
            )
            weight_history.append(weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1. A text without words gets the model's lowest score."""

    def score_batch(texts: pa.Array) -> Results:
        text_entries = map(_FeatureMatcher(model.features).entries, texts.to_pylist())
        max_logits = [entries.logits(model.weights).max() for entries in text_entries]
        return {"score": sigmoid(np.array(max_logits, float) + model.bias)}

    return with_batch_results(docs, score_batch, "score double")


def generate_counterfactuals(
    text: str, identity_terms: Iterable[Sequence[str]]
) -> list[str]:
    """Return the joined sentences containing identity terms, followed by term-swapped variants."""
    text = text.lower()
    term_index = {
        term: (group, position)
        for group in identity_terms
        for position, term in enumerate(group)
        if len(group) > 1 and term in text
    }
    sentences = _SENTENCE_END.split(text) if term_index else []
    identity_text = " ".join(
        s for s in sentences if not term_index.keys().isdisjoint(_WORD.findall(s))
    )

    def swap_term(word: str, shift: int) -> str:
        if word not in term_index:
            return word
        group, position = term_index[word]
        return group[(position + 1 + shift % (len(group) - 1)) % len(group)]

    seed = zlib.crc32(identity_text.encode())
    swapped = (
        _WORD.sub(lambda match: swap_term(match[0], seed + i), identity_text)
        for i in range(_IDENTITY_SWAPS)
    )
    return [identity_text, *swapped] if identity_text else []


class _Entries(NamedTuple):
    """A text's sparse passage-by-feature matrix in coordinate (COO) format."""

    passage: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.passage, self.value * weights[self.feature], minlength=1
        )

    def worst_under(self, weight_history: Sequence[np.ndarray]) -> "_Entries":
        """Keep the top-scoring passages under each weight vector and reindex them."""
        rankings = (
            np.argsort(-self.logits(weights), kind="stable")
            for weights in weight_history
        )
        top_passages = np.unique(
            [ranking[:_PASSAGES_PER_ROUND] for ranking in rankings]
        )
        entry_idx, passage_idx = np.nonzero(self.passage[:, None] == top_passages)
        return _Entries(
            passage_idx.astype(np.int32), self.feature[entry_idx], self.value[entry_idx]
        )


class _FeatureMatcher:
    """Matches selected features in texts. A prefilter on leading hash bits skips most lookups."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._may_be_chosen = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_chosen[features >> (64 - _FILTER_BITS)] = True

    def entries(self, text: str) -> _Entries:
        hashes, word_idx, n_words = _hash_features(text)
        candidates = np.flatnonzero(self._may_be_chosen[hashes >> (64 - _FILTER_BITS)])
        width = max(len(self._features), 1)
        feature_idx = np.searchsorted(self._features, hashes[candidates]) % width
        is_match = self._features[feature_idx] == hashes[candidates]
        # Passage `n` consists of half-passages `n` and `n + 1`.
        n_halves = max(math.ceil(2 * n_words / PASSAGE_WORDS), 2)
        half_idx = word_idx[candidates[is_match]] * n_halves // max(n_words, 1)
        passage = np.stack([half_idx - 1, half_idx])
        in_bounds = (passage >= 0) & (passage < n_halves - 1)
        flat_idx, counts = np.unique(
            (passage * width + feature_idx[is_match])[in_bounds], return_counts=True
        )
        # Normalize by length, since a few chance matches are weaker evidence in a longer passage.
        values = np.log1p(counts) * np.sqrt(300 / (30 + 2 * n_words / n_halves))
        return _Entries(
            *np.array(np.divmod(flat_idx, width), np.int32), values.astype(np.float32)
        )


def _hash_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hashes of all words and prefixes, their word indices, and the word count."""
    code_points = letter_code_points(text)[1:]
    offsets = np.concatenate([[0], np.flatnonzero(code_points == SPACE) + 1])
    starts, sizes = offsets[:-1], np.diff(offsets)
    pos_in_word = np.arange(len(code_points)) - np.repeat(starts, sizes)
    cumsum = sizes_to_offsets(
        code_points
        * _POSITION_MULTIPLIERS.view(np.int64).take(pos_in_word, mode="clip")
    )
    word_idx = [np.arange(len(starts))]
    hashes = [np.diff(cumsum[offsets])]
    for length in _PREFIX_LENGTHS:
        word_idx.append(np.flatnonzero(sizes > length))
        prefix_starts = starts[word_idx[-1]]
        hashes.append(cumsum[prefix_starts + length] - cumsum[prefix_starts])
    return np.concatenate(hashes), np.concatenate(word_idx), len(starts)


def _select_most_toxic_passages(
    train_df: DataFrame,
    features: np.ndarray,
    weight_history: Sequence[np.ndarray],
    identity_terms: Sequence[Sequence[str]],
) -> pa.Table:
    """Collect each `label` with top-passage features for its text and counterfactual `variants`."""

    def featurize_batch(texts: pa.Array) -> Results:
        matcher = _FeatureMatcher(features)
        variants = (
            [text, *generate_counterfactuals(text, identity_terms)]
            for text in texts.to_pylist()
        )
        top_entries = [
            [matcher.entries(variant).worst_under(weight_history) for variant in group]
            for group in variants
        ]
        return {"variants": top_entries}

    entries_schema = (
        "struct<passage array<int>, feature array<int>, value array<float>>"
    )
    # A deterministic row order makes the floating-point sums exactly reproducible.
    key = xxhash64("text")
    n_partitions = train_df.sparkSession.sparkContext.defaultParallelism
    sorted_df = train_df.repartition(n_partitions, key).sortWithinPartitions(
        key, "label"
    )
    return (
        with_batch_results(
            sorted_df, featurize_batch, f"variants array<{entries_schema}>"
        )
        .drop("text")
        .toArrow()
    )


def _build_non_toxic_passages(sample_df: DataFrame) -> DataFrame:
    """Concatenate short non-toxic texts into extra examples of roughly one passage each.

    Short texts alone do not show how chance matches accumulate in the passages of a long text.
    """
    n_words = regexp_count("text", lit(r"[\p{L}\p{M}]+"))
    short_df = sample_df.filter((col("label") <= 0) & (n_words < PASSAGE_WORDS))
    n_passages = 1 + (short_df.agg(F.sum(n_words)).first()[0] or 0) // PASSAGE_WORDS
    return (
        short_df.groupBy(pmod(xxhash64("text"), n_passages))
        .agg(sort_array(collect_list("text")).alias("texts"))
        .filter(size("texts") > 1)
        .select(array_join("texts", "\n").alias("text"), lit(0).alias("label"))
    )


def _select_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select features that are significantly more frequent in toxic texts, using a G-test.

    Returns the sorted feature hashes and their log-count ratios.
    """
    is_toxic = col("label") > 0
    total_toxic, total_clean = sample_df.agg(
        count_if(is_toxic), count_if(~is_toxic)
    ).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64), np.zeros(0)

    def extract_hashes(texts: pa.Array) -> Results:
        return {
            "hashes": [np.unique(_hash_features(text)[0]) for text in texts.to_pylist()]
        }

    toxic = col("toxic")
    clean = col("clean")
    prior = total_toxic / (total_toxic + total_clean)
    log_ratio = log((toxic + prior) / total_toxic) - log(
        (clean + 1 - prior) / total_clean
    )
    g_statistic = 2 * (
        _weighted_entropy(lit(total_toxic), lit(total_clean))
        - _weighted_entropy(toxic, clean)
        - _weighted_entropy(total_toxic - toxic, total_clean - clean)
    )
    selected = (
        with_batch_results(sample_df, extract_hashes, "hashes array<long>")
        .select(explode_outer("hashes").alias("hash"), "label")
        .groupBy("hash")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .filter(
            isnotnull("hash")
            & (log_ratio > 0)
            & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
        )
        .select("hash", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("hash")
    )
    return selected["hash"].to_numpy(), selected["ratio"].to_numpy()


def _weighted_entropy(n_pos: Column, n_neg: Column) -> Column:
    """Return the binary entropy of two class counts, multiplied by their sum."""
    total_term, pos_term, neg_term = (
        count * log(greatest(count, lit(1))) for count in (n_pos + n_neg, n_pos, n_neg)
    )
    return total_term - pos_term - neg_term


def _train(
    examples: pa.Table, scales: np.ndarray, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus the squared logit differences of counterfactual pairs.

    The gradient is accumulated over batches to keep intermediate arrays small.
    """
    grad_fns = [
        _make_gradient_fn(batch, pairing_weight)
        for batch in examples.to_batches(_TEXTS_PER_BATCH)
    ]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:-1]
        bias = params[-1]
        param_scales = np.append(scales, 1)
        penalty_grad = np.append(_L2 * weights + _L1, 0.1 * (bias - _PRIOR_LOGIT))
        scaled_weights = weights * scales
        return penalty_grad + param_scales * sum(
            grad_fn(scaled_weights, bias) for grad_fn in grad_fns
        )

    initial = np.append(np.zeros(len(scales)), _PRIOR_LOGIT)
    fitted = descend(
        compute_gradient, initial, _STEPS, lowest=np.append(initial[:-1], -np.inf)
    )
    return fitted[:-1] * scales, float(fitted[-1])


def _make_gradient_fn(
    batch: pa.RecordBatch, pairing_weight: float
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Return a function that computes the batch's loss gradient from the weights and bias.

    Variant 0 of an example is its full text, variant 1 holds its sentences with identity terms,
    and the remaining variants are counterfactuals.
    """
    variants = batch["variants"].flatten()
    example_offsets = list_offsets(batch["variants"])
    labelled_idx = example_offsets[:-1]
    labels = batch["label"].to_numpy() > 0
    original_idx = labelled_idx[segment_ids(example_offsets)] + 1
    swapped_idx = np.flatnonzero(np.arange(len(variants)) > original_idx)
    original_idx = original_idx[swapped_idx]

    passage, feature, value = (
        field.flatten().to_numpy() for field in variants.flatten()
    )
    entry_variant = segment_ids(list_offsets(variants.field("value")))
    passage_counts = np.ones(len(variants), np.int64)
    np.maximum.at(passage_counts, entry_variant, passage + 1)
    passage_offsets = sizes_to_offsets(passage_counts)
    passage_variant = segment_ids(passage_offsets)
    entry_counts = np.bincount(
        passage_offsets[entry_variant] + passage, minlength=len(passage_variant)
    )
    is_nonempty = entry_counts > 0
    starts = sizes_to_offsets(entry_counts[entry_counts > 0])[:-1]

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        passage_logits = np.zeros(len(passage_variant))
        logit_grads = np.zeros(len(passage_counts))
        passage_logits[is_nonempty] = np.add.reduceat(
            value * weights.take(feature), starts
        )
        logits = np.maximum.reduceat(passage_logits, passage_offsets[:-1])
        logit_grads[labelled_idx] = sigmoid(logits[labelled_idx] + bias) - labels
        logit_grads[swapped_idx] = (
            2
            * pairing_weight
            / _IDENTITY_SWAPS
            * (logits[swapped_idx] - logits[original_idx])
        )
        np.subtract.at(logit_grads, original_idx, logit_grads[swapped_idx])
        is_max = passage_logits == logits[passage_variant]
        passage_grads = (
            is_max
            * (logit_grads / np.bincount(passage_variant, is_max, len(logit_grads)))[
                passage_variant
            ]
        )
        weight_grads = np.bincount(
            feature, value * passage_grads.repeat(entry_counts), len(weights)
        )
        return np.append(weight_grads, logit_grads[labelled_idx].sum())

    return compute_gradient
