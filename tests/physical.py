"""Helpers for inspecting Spark physical plans, scan metrics and job counts."""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_inputs(plan: str) -> Iterator[str]:
    """Yield the plan subtree under each shuffle exchange."""
    lines = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    for i, (depth, line) in enumerate(lines):
        if line[depth:].startswith("Exchange"):
            subtree = takewhile(
                lambda node, root_depth=depth: node[0] > root_depth, lines[i + 1 :]
            )
            yield "\n".join(text for _, text in subtree)


def count_table_scans(table: str, *plans: str) -> int:
    """Count the file scans of a table across the given plans."""
    return len(re.findall(rf"FileScan[^\n]*/{table}[./]", "\n".join(plans)))


def scan_metrics(df: DataFrame, *metric_names: str) -> tuple[int, ...]:
    """Execute a DataFrame with one scan and no shuffle, and return the requested scan metrics."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return tuple(metrics.apply(name).value() for name in metric_names)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
