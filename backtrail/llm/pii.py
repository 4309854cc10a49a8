"""Weakly supervised PII detection using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. No manual
labels are needed: expectation-maximisation (EM) estimates each labeler's accuracy from their
agreement, and the resulting soft labels train a logistic span classifier. Both models treat spans
with the same entity type, votes and shape features identically, so training covers the whole corpus
but collects only one count per combination. The labelers bound the number of combinations.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    element_at,
    exp,
    flatten,
    greatest,
    inline_outer,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from backtrail.llm.batches import text_or_empty
from backtrail.llm.expressions import let, prefix_scan, with_struct_fields
from backtrail.llm.pii_labelers import (
    BASE_ENTITY_TYPES,
    ENTITY_TYPES,
    LABELERS,
    SHAPE_FEATURES,
    EntityType,
    passes_validation,
)
from backtrail.llm.training import descend, sigmoid

ENTITY_TYPE_NAMES = [entity_type.name for entity_type in ENTITY_TYPES]
BASE_ENTITY_TYPE_NAMES = [entity_type.name for entity_type in BASE_ENTITY_TYPES]

_CONTEXT_CHARS = 40
_EM_ROUNDS, _STEPS = 50, 400
# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 50
# Probability that a span is PII when every labeler abstains.
_NO_VOTE_PROBABILITY = 0.05
_L2 = 0.1


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and span classifier weights."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    feature_weights: list[float]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the model on all candidate spans in the corpus, using the priors if there are none."""
    spans = docs.select(inline_outer(_find_candidate_spans(text_or_empty()))).filter(
        isnotnull("kind")
    )
    span_groups = sorted(spans.groupBy("kind", "features").count().collect())
    n_features = len(LABELERS) + len(SHAPE_FEATURES)
    features = np.array([row["features"] for row in span_groups], float).reshape(
        -1, n_features
    )
    one_hot_types = np.eye(len(ENTITY_TYPES))[
        [ENTITY_TYPE_NAMES.index(row["kind"]) for row in span_groups]
    ]
    counts = np.array([row["count"] for row in span_groups], float)
    votes = features[:, : len(LABELERS)]

    accuracies = estimate_accuracies(
        votes, counts, np.array([x.prior_accuracy for x in LABELERS])
    )
    targets = np.where(
        votes.any(axis=1), sigmoid(votes @ _log_odds(accuracies)), _NO_VOTE_PROBABILITY
    )
    inputs = np.hstack([one_hot_types, features])
    prior = np.array(
        [
            *[-0.5] * len(ENTITY_TYPES),
            *_log_odds(accuracies),
            *[0.0] * len(SHAPE_FEATURES),
        ]
    )
    # Log-scale the counts so the most frequent combination does not dominate in a large corpus.
    sample_weights = np.log1p(counts)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            sample_weights * (sigmoid(inputs @ weights) - targets)
        ) @ inputs + _L2 * (weights - prior)

    weights = descend(compute_gradient, prior, _STEPS).tolist()
    accuracy_by_labeler = dict(
        zip((labeler.name for labeler in LABELERS), accuracies.tolist())
    )
    return SpanModel(
        accuracy_by_labeler, weights[: len(ENTITY_TYPES)], weights[len(ENTITY_TYPES) :]
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate labeler accuracies with EM, assuming independent errors (Dawid and Skene 1979).

    Row `i` of `votes` occurred `counts[i]` times. Rows with fewer than two votes are ignored,
    because a single vote carries no information about its labeler's accuracy.
    """
    has_multiple_votes = np.abs(votes).sum(axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = priors
    for _ in range(_EM_ROUNDS):
        pii_probs = sigmoid(votes @ _log_odds(accuracies))
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        total_votes = counts @ np.abs(votes)
        accuracies = (
            (correct_votes + _PRIOR_VOTES * priors) / (total_votes + _PRIOR_VOTES)
        ).clip(0.51, 0.99)
    return accuracies


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Add `spans`: structs of `kind`, `start`, `end`, `is_base` and the classifier's `score`.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by entity
    type in `ENTITY_TYPES` order, then by start. All email addresses, and all IP addresses, card
    numbers and international phone numbers that pass validation, are base spans regardless of
    score. A span of any other type is included if it scores at least `threshold` and is not
    contained in a base span. Texts with no detected PII get an empty array.
    """
    type_weights = map_from_arrays(lit(ENTITY_TYPE_NAMES), lit(model.kind_weights))

    def score_span(span: Column) -> Column:
        terms = zip_with(
            span["features"], lit(model.feature_weights), lambda x, w: x * w
        )
        logit = aggregate(
            terms, type_weights[span["kind"]], lambda acc, term: acc + term
        )
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return struct(*fields, (1 / (1 + exp(-logit))).alias("score"))

    def is_accepted(span: Column) -> Column:
        is_learned = ~span["kind"].isin(BASE_ENTITY_TYPE_NAMES)
        return span["is_base"] | (is_learned & (span["score"] >= threshold))

    spans = F.filter(
        transform(_find_candidate_spans(text_or_empty()), score_span), is_accepted
    )
    sorted_spans = _sort_by(spans, lambda span: struct(span["start"], ~span["is_base"]))
    spans = let(sorted_spans, _drop_covered_spans)
    spans = _sort_by(
        spans, lambda span: array_position(lit(ENTITY_TYPE_NAMES), span["kind"])
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its entity type, such as `[EMAIL]`. Null text stays null.

    Overlapping spans are merged and tagged with the type of the first span.
    """

    def replace_spans(context: Column) -> Column:
        chars = context["chars"]
        sorted_spans = context["ordered"]
        max_ends = context["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            is_disjoint = span["start"] >= max_ends[i]
            return when(
                is_disjoint, concat(slice_text(max_ends[i], span["start"]), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def build_context(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b))
        chars = split(text, "")
        return struct(
            chars.alias("chars"),
            sorted_spans.alias("ordered"),
            max_ends.alias("reached"),
        )

    context = let(_sort_by(spans, lambda span: span["start"]), build_context)
    return when(size(spans) > 0, let(context, replace_spans)).otherwise(text)


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _find_candidate_spans(text: Column) -> Column:
    """Return all entity matches with `kind`, `start`, `end`, `is_base`, and vote and shape features."""

    def find_matches(entity_type: EntityType) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = split(text, entity_type.pattern).alias("gaps")
            match_group = struct(
                lit(entity_type.name).alias("kind"), matches.alias("hits"), gaps
            )
            return when(size(matches) > 0, match_group)

        return let(regexp_extract_all(text, lit(entity_type.pattern), 0), with_gaps)

    matches_by_hint = [
        when(
            text.rlike(hint) if hint else lit(True),
            array(
                *(
                    find_matches(entity_type)
                    for entity_type in ENTITY_TYPES
                    if entity_type.hint == hint
                )
            ),
        )
        for hint in dict.fromkeys(entity_type.hint for entity_type in ENTITY_TYPES)
    ]
    match_groups = _drop_nulls(flatten(_drop_nulls(array(*matches_by_hint))))
    return transform(
        flatten(transform(match_groups, _compute_match_offsets)), _extract_span_features
    )


def _compute_match_offsets(found: Column) -> Column:
    """Compute match offsets from cumulative match and gap lengths, as Spark does not report them."""
    matches, gaps = found["hits"], found["gaps"]

    def build_span(match: Column, i: Column, end: Column) -> Column:
        return struct(
            found["kind"].alias("kind"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            match.alias("text"),
            substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
        )

    segment_lengths = transform(
        matches, lambda match, i: length(gaps[i]) + length(match)
    )
    return let(
        prefix_scan(segment_lengths, lambda a, b: a + b),
        lambda ends: transform(
            matches, lambda match, i: build_span(match, i, ends[i + 1])
        ),
    )


def _extract_span_features(span: Column) -> Column:
    votes = [labeler.vote(span) for labeler in LABELERS]
    shapes = [
        span[field].rlike(pattern).cast("int")
        for field, pattern in SHAPE_FEATURES.values()
    ]
    is_base = span["kind"].isin(BASE_ENTITY_TYPE_NAMES) & coalesce(
        passes_validation(span), lit(True)
    )
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return struct(
        *fields, is_base.alias("is_base"), array(*votes, *shapes).alias("features")
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop non-base spans contained in a base span. Expects spans sorted by start, base first."""

    def filter_uncovered(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
        )

    base_ends = transform(
        spans, lambda span: when(span["is_base"], span["end"]).otherwise(0)
    )
    filtered_spans = let(
        prefix_scan(base_ends, lambda a, b: greatest(a, b)), filter_uncovered
    )
    return when(size(spans) > 1, filtered_spans).otherwise(spans)


def _sort_by(items: Column, key: Callable[[Column], Column]) -> Column:
    keyed = transform(
        items, lambda item: struct(key(item).alias("key"), item.alias("item"))
    )
    return sort_array(keyed)["item"]


def _drop_nulls(items: Column) -> Column:
    return F.filter(items, lambda item: item.isNotNull())
