"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from backtrail.llm.batches import text_or_empty


def sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the distinct `text` values of up to `max_rows` labelled ids, with an integer `label`.

    Sampling takes the ids with the lowest hashes, so it is deterministic. Null ids and labels are
    ignored. If an id or text has several labels, the highest is used.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size arrays returned by `batch_fn` over all batches into a flat array.

    Each task sends only its partial sum to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(batch_fn, batches))):
            yield pa.record_batch({"total": [total.ravel()]})

    partial_sums = df.mapInArrow(sum_partition, "total array<double>").collect()
    return np.sum([row.total for row in partial_sums], axis=0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def descend(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    lowest: np.ndarray | float = -np.inf,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Minimise a loss using Adam with linear learning rate decay, keeping weights >= `lowest`."""
    weights = np.array(initial_weights, dtype=float)
    avg_grad = np.zeros_like(weights)
    avg_sq_grad = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        update = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / (n_steps + 1)) * update, lowest
        )
    return weights
