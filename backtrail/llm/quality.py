"""Document quality filtering with count-based heuristics and line classification.

Heuristics reject clearly low-quality documents. A conditional random field (CRF) labels each line
as content or boilerplate from its features and the labels of adjacent lines. A document that passes
the heuristics is kept if a large enough fraction of its characters is content.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, split, when, zip_with

from backtrail.llm.batches import (
    Results,
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    get_bytes_and_offsets,
    segment_ids,
    segment_sums,
    text_or_empty,
    with_batch_results,
)
from backtrail.llm.line_crf import LineModel, fit_crf, misfit, viterbi
from backtrail.llm.training import sample_labelled_texts, sum_over_batches
from backtrail.llm.words import split_words
from backtrail.sources.scratch import ensure_row_bound, scratch_scope

SYMBOLS = "#*$%&|<>"

# Common web page boilerplate phrases.
_BOILERPLATE_PATTERN = (
    "all rights reserved|click here|cookie|copyright|©|log in|newsletter|privacy policy"
    "|read more|share this|sign in|sign up|skip to|subscribe|terms of"
)
_SENTENCE_END = r"""[.!?…。]["'”»)]?$"""

# Line features and their weights before training.
_PRIOR_WEIGHTS = {
    "constant": 0.5,
    "log_words": 0.6,
    "ends_sentence": 1.0,
    "first_or_last": -0.3,
    "symbol_words": -10.0,
    "letterless_words": -5.0,
    "shouted_words": -6.0,
    "stuttered_words": -8.0,
    "repeated_words": -1.0,
    "repeated_line": -6.0,
    "furniture_per_word": -20.0,
}
PRIOR_MODEL = LineModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, is_content array<boolean>, content_share double, kept boolean"
)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> LineModel:
    """Train the line CRF on at most `max_examples` rows of `labels` (`doc_id`, `quality` 0 or 1).

    Lines of high-quality documents are labelled as content unless they duplicate an earlier line.
    All other lines are labelled as boilerplate. Training data stays on the executors, which return
    only sums. Returns `PRIOR_MODEL` if there are no labelled lines.
    """

    def extract_features(texts: pa.Array) -> Results:
        lines = _LineStats(texts)
        doc_features = np.split(lines.features().astype(np.float32), lines.bounds[1:-1])
        return {"features": [features.tobytes() for features in doc_features]}

    def evaluate_objective(parameters: np.ndarray) -> np.ndarray:
        totals = sum_over_batches(
            examples, lambda batch: misfit(*_build_training_arrays(batch), parameters)
        )
        return totals.reshape(len(parameters) + 1, -1)

    has_words = col("text").rlike(r"\S")
    sample = sample_labelled_texts(docs, labels, "quality", max_examples).filter(
        has_words
    )
    with scratch_scope():
        examples, count = ensure_row_bound(
            with_batch_results(sample, extract_features, "features binary").drop("text")
        )
        return fit_crf(evaluate_objective, PRIOR_MODEL) if count else PRIOR_MODEL


def evaluate_quality(
    docs: DataFrame,
    model: LineModel = PRIOR_MODEL,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics, line labels and the `kept` flag to each document.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in a repeated trigram). `base_failed` flags documents with too few words
    or too many repeated words. `is_content` has one flag per line, false for blank lines.
    `content_share` is the fraction of `word_chars` in content lines, or 0 if there are no words.
    """

    def evaluate_batch(texts: pa.Array) -> Results:
        lines = _LineStats(texts)
        margins = (lines.features() @ model.weights).tolist()
        transitions = model.transitions.tolist()
        is_content = np.zeros(len(margins), bool)
        for start, end in zip(lines.bounds, lines.bounds[1:]):
            is_content[start:end] = viterbi(margins[start:end], transitions)
        line_counts = {
            "n_words": lines.words,
            "word_chars": lines.chars,
            "n_symbols": lines.symbols,
            "n_dup_lines": lines.is_repeat,
            "n_repeat_words": lines.repeated_words,
        }
        counts = {
            name: segment_sums(values, lines.bounds)
            for name, values in line_counts.items()
        }
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        content_share = segment_sums(lines.chars * is_content, lines.bounds) / counts[
            "word_chars"
        ].clip(1)
        return {
            **counts,
            "base_failed": base_failed,
            "is_content": lines.among_blank_lines(is_content),
            "content_share": content_share,
            "kept": ~base_failed & (content_share >= min_content_share),
        }

    return with_batch_results(docs, evaluate_batch, _RESULT_SCHEMA)


def content_text() -> Column:
    """Return the text without boilerplate or blank lines. Requires `evaluate_quality` output."""
    lines = split(text_or_empty(), "\n")
    content = zip_with(
        lines, "is_content", lambda line, is_content: when(is_content, line)
    )
    return array_join(content, "\n")


def _build_training_arrays(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line features, line labels and per-document line offsets for a batch."""
    data, byte_offsets = get_bytes_and_offsets(examples["features"])
    features = data.view(np.float32).reshape(-1, len(_PRIOR_WEIGHTS))
    offsets = byte_offsets // features[0].nbytes
    is_high_quality = examples["label"].to_numpy()[segment_ids(offsets)] > 0
    is_first_occurrence = features[:, list(_PRIOR_WEIGHTS).index("repeated_line")] == 0
    return (
        features.astype(float),
        (is_high_quality & is_first_occurrence).astype(int),
        offsets,
    )


class _LineStats:
    """Statistics for non-blank lines. The lines of text `i` are `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self._distinct, self._codes, word_offsets = split_words(lines.flatten())
        self._all_bounds = list_offsets(lines)
        self._is_filled = np.diff(word_offsets) > 0
        self._texts = lines.flatten().filter(self._is_filled)
        self.bounds = sizes_to_offsets(self._is_filled)[self._all_bounds]
        self.words = np.diff(word_offsets)[self._is_filled]
        self._word_bounds = sizes_to_offsets(self.words)

        data, byte_offsets = get_bytes_and_offsets(self._distinct)
        self._symbols = segment_sums(
            np.isin(data, list(SYMBOLS.encode())), byte_offsets
        )
        self.symbols = self._total(self._symbols)
        self.chars = self._total(pc.utf8_length(self._distinct))
        is_repeated = _in_repeated_trigram(self._codes, self._word_bounds[self.bounds])
        self.repeated_words = segment_sums(is_repeated, self._word_bounds)
        line_keys = segment_ids(self.bounds) * len(self._texts) + _factorize(
            self._texts
        )
        self.is_repeat = np.ones(len(line_keys), bool)
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, one column per `_PRIOR_WEIGHTS` entry."""
        vocabulary = self._distinct
        codes = self._codes
        line_indices = np.arange(len(self.words))
        last_words = vocabulary.take(codes[self._word_bounds[1:] - 1])
        repeats_previous = np.diff(codes, prepend=-1) == 0
        repeats_previous[self._word_bounds[:-1]] = False
        is_all_caps = pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 2)
        )
        boilerplate_counts = pc.count_substring_regex(
            self._texts, _BOILERPLATE_PATTERN, ignore_case=True
        )
        features = {
            "constant": np.ones(len(line_indices)),
            "log_words": np.log(self.words.clip(max=64)),
            "ends_sentence": pc.match_substring_regex(last_words, _SENTENCE_END),
            "first_or_last": np.isin(line_indices, [self.bounds, self.bounds - 1]),
            "symbol_words": self._share(self._symbols > 0),
            "letterless_words": 1
            - self._share(pc.match_substring_regex(vocabulary, r"\pL")),
            "shouted_words": self._share(is_all_caps),
            "stuttered_words": segment_sums(repeats_previous, self._word_bounds)
            / self.words,
            "repeated_words": self.repeated_words / self.words,
            "repeated_line": self.is_repeat,
            "furniture_per_word": np.asarray(boilerplate_counts) / self.words,
        }
        return np.column_stack(
            [np.asarray(features[name], float) for name in _PRIOR_WEIGHTS]
        )

    def among_blank_lines(self, flags: np.ndarray) -> pa.ListArray:
        """Return one list of flags per text, filling in false for blank lines."""
        all_flags = np.zeros(len(self._is_filled), bool)
        all_flags[self._is_filled] = flags
        return to_list_array(all_flags, self._all_bounds)

    def _total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        word_values = np.asarray(vocab_values).astype(np.int64)[self._codes]
        return np.add.reduceat(word_values, self._word_bounds[:-1])

    def _share(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return self._total(vocab_values) / self.words


def _in_repeated_trigram(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_ids = segment_ids(offsets)
    vocab_size = codes.max(initial=0) + 1
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = _factorize(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    is_repeated_bigram = np.bincount(bigrams)[bigrams] > 1
    trigrams = _factorize(
        bigrams[is_repeated_bigram] * vocab_size + codes[starts[is_repeated_bigram] + 2]
    )
    starts = starts[is_repeated_bigram][np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[np.add.outer(starts, np.arange(3))] = True
    return mask


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
