"""Parquet writers that return row counts without rereading the output."""

import time
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

_METRICS_TIMEOUT_SECONDS = 10
_POLL_SECONDS = 0.005


def write_with_row_count(
    df: DataFrame, path: str, partition_by: str | None = None
) -> int:
    """Write a DataFrame to a new folder and return its row count."""
    return write_with_condition_counts(df, path, [], partition_by)[0]


def write_with_condition_counts(
    df: DataFrame,
    path: str,
    conditions: Sequence[Column],
    partition_by: str | None = None,
) -> list[int]:
    """Write a DataFrame to a new folder and return its row count, then one count per condition.

    The counts are observed during the write. They arrive in a listener event, which a busy cluster
    can drop, so after a timeout this falls back to counting the rows in the written files.
    """
    count_exprs = [count("*"), *map(count_if, conditions)]
    observation, count_exprs = Observation(), [
        expr.alias(f"count{i}") for i, expr in enumerate(count_exprs)
    ]
    df.observe(observation, *count_exprs).write.parquet(path, partitionBy=partition_by)
    if _arrives(observation):
        metrics = observation.get
        return [metrics[f"count{i}"] for i in range(len(count_exprs))]
    return list(
        df.sparkSession.read.schema(df.schema).parquet(path).agg(*count_exprs).first()
    )


def await_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Wait for the metrics of a completed write. Returns None if the listener event was dropped."""
    return observation.get if _arrives(observation) else None


def _arrives(observation: Observation) -> bool:
    """Return whether the metrics arrive in time. Polls because `Observation.get` has no timeout."""
    future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return False
        time.sleep(_POLL_SECONDS)
    return True
