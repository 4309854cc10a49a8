"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits several centroids per language to cover multiple scripts or registers. A text is
rejected if it is much further from its nearest centroid than that language's training texts of
similar length, which catches gibberish and languages not seen in training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from backtrail.llm.batches import (
    Results,
    sizes_to_offsets,
    list_offsets,
    segment_ids,
    text_or_empty,
    with_batch_results,
)
from backtrail.llm.words import letter_code_points
from backtrail.scaling.joins import lookup_join
from backtrail.settings import parallelism
from backtrail.sources.scratch import stage

UNDETERMINED = "und"

_HASH_BITS = 16
_DIMENSIONS = 1 << _HASH_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Scale term frequencies sublinearly so that one heavily repeated word cannot dominate.
_DAMPING = 0.75
_LENGTH_BANDS = 32
_CLUSTER_ROUNDS = 8
# Each centroid takes 256 KB in every task, so limit how many are loaded per pass over the texts.
_CENTROIDS_PER_PASS = 256

_BAND_KEYS = ["nearest_language", "length_band"]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted `languages`, per-dimension IDF weights and two staged tables.

    `centroids` holds the centroid vectors and their `count` per `lang`. `typical` holds the baseline
    (mean) cosine similarity per `nearest_language` and `length_band`, where the band is the number
    of binary digits in the text length.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: DataFrame
    typical: DataFrame | None = None


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, max_examples: int = 1000
) -> LanguageModel:
    """Fit a model for any number of languages on rows with a `lang` and a letter in their `text`.

    Document frequencies and baseline scores are computed over all those rows. Each language is
    clustered on at most `max_examples` distinct texts.
    """
    labelled = _filter_labelled(docs)
    model = _fit_centroids(labelled, centroids_per_language, max_examples)
    return replace(
        model, typical=_compute_baseline_scores(_with_nearest_language(labelled, model))
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add `nearest_language`, its cosine similarity `score`, `rejected` and predicted `language`.

    Also adds `length_band` and that band's `typical_score`. A text is rejected, and its `language`
    set to "und", if its score is at most `tolerance` times `typical_score`. If the text has no
    letters or the model has no languages, the nearest language is "und" and the score is 0. Ties
    are broken by language sort order.
    """
    return _with_language_predictions(
        _with_nearest_language(docs, model), model.typical, tolerance
    )


def fit_and_identify_languages(
    docs: DataFrame,
    is_training: Column,
    centroids_per_language: int = 4,
    max_examples: int = 1000,
    tolerance: float = 0.5,
) -> DataFrame:
    """Fit on the `is_training` rows, then predict the language of every row and drop `text`.

    Equivalent to `fit_language_model` followed by `identify_language`, but training rows are scored
    only once, for both their own predictions and the baseline scores.
    """
    model = _fit_centroids(
        _filter_labelled(docs.filter(is_training)), centroids_per_language, max_examples
    )
    is_training_example = is_training & isnotnull("lang")
    # Store the training flag in `language`, since the prediction overwrites that column anyway.
    scored = stage(
        _with_nearest_language(
            docs.withColumn("language", is_training_example), model
        ).drop("text")
    )
    return _with_language_predictions(
        scored, _compute_baseline_scores(scored.filter("language")), tolerance
    )


def _filter_labelled(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    return texts.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))


def _fit_centroids(
    labelled: DataFrame, num_clusters: int, max_examples: int
) -> LanguageModel:
    """Fit the IDF weights and cluster a sample of each language's texts.

    Texts are vectorised first so that each language's task receives rows of bounded size.
    """
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    sample_rate = greatest(1.5 * max_examples / F.count("*"), F.min(sample_key)).alias(
        "rate"
    )
    lang_stats = stage(
        labelled.groupBy("lang").agg(F.count("*").alias("texts"), sample_rate)
    )
    doc_counts = dict(lang_stats.select("lang", "texts").collect())
    idf = _compute_idf(labelled, sum(doc_counts.values()))

    def vectorise(texts: pa.Array) -> Results:
        vectors = [_tfidf_vector(text, idf) for text in texts.to_pylist()]
        return dict(zip(("dimensions", "weights"), zip(*vectors)))

    def cluster_language(group: pa.Table) -> pa.Table:
        lang_centroids = _spherical_kmeans(group.sort_by("turn"), num_clusters)
        return pa.table(
            {
                "lang": group["lang"][:1],
                "count": [len(lang_centroids)],
                "raw": [lang_centroids.tobytes()],
            }
        )

    sampled_texts = (
        lookup_join(labelled, lang_stats, ["lang"])
        .filter(sample_key <= col("rate"))
        .distinct()
    )
    repartitioned = sampled_texts.repartition(parallelism(labelled.sparkSession))
    sampled_vectors = (
        with_batch_results(
            repartitioned, vectorise, "dimensions array<int>, weights array<float>"
        )
        .select("lang", sample_key.alias("luck"), "dimensions", "weights")
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("luck"))
        )
        .filter(col("turn") <= max_examples)
    )
    centroids = sampled_vectors.groupBy("lang").applyInArrow(
        cluster_language, "lang string, count long, raw binary"
    )
    return LanguageModel(tuple(sorted(doc_counts)), idf, stage(centroids))


def _with_nearest_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_language`, `score` and `length_band`, scoring one language batch at a time."""
    length_band = F.length(F.bin(F.length(text_or_empty())))
    initial_cols = {
        "nearest_language": lit(UNDETERMINED),
        "score": lit(-1.0),
        "length_band": length_band,
    }
    docs = docs.withColumns(initial_cols)
    for batch_index, languages in enumerate(_iter_language_batches(model)):
        docs = _update_nearest_language(
            stage(docs) if batch_index else docs, model, languages
        )
    return docs.withColumn("score", greatest("score", lit(0.0)))


def _iter_language_batches(model: LanguageModel) -> Iterator[list[str]]:
    centroid_counts = sorted(model.centroids.select("lang", "count").collect())
    batch_ids = (
        sizes_to_offsets([count for _, count in centroid_counts]) // _CENTROIDS_PER_PASS
    )
    for _, batch in groupby(
        zip(batch_ids, centroid_counts), key=lambda entry: entry[0]
    ):
        yield [lang for _, (lang, _) in batch]


def _update_nearest_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str]
) -> DataFrame:
    centroid_bytes = dict(
        model.centroids.filter(col("lang").isin(languages))
        .select("lang", "raw")
        .collect()
    )
    matrices = [
        np.frombuffer(centroid_bytes[lang], np.float32).reshape(-1, _DIMENSIONS)
        for lang in languages
    ]
    centroids = np.ascontiguousarray(np.vstack(matrices).T)
    idf = model.idf
    centroid_labels = [
        lang for lang, matrix in zip(languages, matrices) for _ in matrix
    ]

    def score_batch(batch: pa.StructArray) -> Results:
        texts, labels, scores = (field.to_pylist() for field in batch.flatten())
        for i, text in enumerate(texts):
            if any(map(str.isalpha, text)):
                indices, weights = _tfidf_vector(text, idf)
                similarities = np.einsum(
                    "d,dc->c", weights, centroids.take(indices, 0)
                ).clip(max=1)
                if similarities[best := similarities.argmax()] > scores[i]:
                    labels[i], scores[i] = centroid_labels[best], float(
                        similarities[best]
                    )
        return {"nearest_language": labels, "score": scores}

    input_col = struct(text_or_empty().alias("text"), "nearest_language", "score")
    return with_batch_results(
        docs, score_batch, "nearest_language string, score double", of=input_col
    )


def _with_language_predictions(
    scored: DataFrame, baselines: DataFrame, tolerance: float
) -> DataFrame:
    docs = scored.drop("typical_score")
    joined = lookup_join(
        docs.select(*_BAND_KEYS, struct("*").alias("row")),
        baselines,
        _BAND_KEYS,
        "left",
    )
    is_rejected = col("score") <= tolerance * col("typical_score")
    language = when(is_rejected, UNDETERMINED).otherwise(col("nearest_language"))
    unpacked = joined.select(
        "row.*", zeroifnull("typical_score").alias("typical_score")
    )
    return unpacked.withColumns({"rejected": is_rejected, "language": language})


def _compute_baseline_scores(scored: DataFrame) -> DataFrame:
    """Compute the mean score per language and length band.

    Empty bands are interpolated from their neighbours, with band 0 anchored at a score of 0.
    """

    def interpolate_bands(means: pa.Table) -> pa.Table:
        means, bands = means.sort_by("length_band"), np.arange(
            _LENGTH_BANDS, dtype=np.int32
        )
        observed = ([0, *means[name].to_pylist()] for name in ("length_band", "mean"))
        scores = np.interp(bands, *observed)
        language = pa.repeat(means["nearest_language"][0], _LENGTH_BANDS)
        return pa.table([language, bands, scores], [*_BAND_KEYS, "typical_score"])

    # Aggregate as decimals so that the result does not depend on row order.
    mean = avg(col("score").cast("decimal(7,6)")).cast("double").alias("mean")
    schema = "nearest_language string, length_band int, typical_score double"
    return stage(
        scored.groupBy(*_BAND_KEYS)
        .agg(mean)
        .groupBy(_BAND_KEYS[0])
        .applyInArrow(interpolate_bands, schema)
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hashed feature index of every character n-gram in a text."""
    code_points = letter_code_points(text)
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> np.uint32(32 - _HASH_BITS)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = np.unique(_hash_ngrams(text), return_counts=True)
    weights = counts.astype(np.float32) ** _DAMPING * idf[indices]
    return indices.view(np.int32), weights / np.linalg.norm(weights)


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                # NumPy increments a repeated index only once, so this counts documents.
                counts[_hash_ngrams(text.as_py()).astype(np.intp)] += 1
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"dimension": indices, "documents": counts[indices]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "dimension long, documents long"
    )
    totals = (
        partial_counts.groupBy("dimension")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_DIMENSIONS)
    doc_frequencies[totals["dimension"].to_numpy()] = totals["documents"].to_numpy()
    return np.log1p((num_docs + 1) / (doc_frequencies + 1)).astype(np.float32)


def _spherical_kmeans(vectors: pa.Table, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, initialised with the first vectors. Empty clusters are dropped."""
    list_arrays = [vectors[name].combine_chunks() for name in ("dimensions", "weights")]
    indices, weights = (array.flatten().to_numpy() for array in list_arrays)
    offsets = list_offsets(list_arrays[0])
    row_ids, assignments = segment_ids(offsets), np.arange(len(vectors))
    for _ in range(_CLUSTER_ROUNDS):
        cluster_masks = (
            assignments[row_ids] == cluster for cluster in range(num_clusters)
        )
        sums = (
            np.bincount(indices[mask], weights[mask], _DIMENSIONS)
            for mask in cluster_masks
        )
        centroids = np.array(
            [row / np.linalg.norm(row) for row in sums if row.any()], np.float32
        )
        similarities = [
            np.add.reduceat(row[indices] * weights, offsets[:-1]) for row in centroids
        ]
        assignments = np.argmax(similarities, axis=0)
    return centroids
