"""Apply any number of rewrite rules to a path column."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode_outer, expr, size

from backtrail.functions.paths import Rewrites, apply_path_rewrites
from backtrail.scaling.running import running_row_number, running
from backtrail.settings import task_rows
from backtrail.sources.scratch import inherit_row_bound, stage


def relocate(
    df: DataFrame, path_col: str, rewrites: Rewrites, count_as: str | None = None
) -> DataFrame:
    """Rewrite `path_col`, optionally counting the rules that changed each path in `count_as`."""
    rewritten = _apply_rewrites_with_trace(df, path_col, rewrites)
    result = rewritten.withColumn(count_as, size("_turns")) if count_as else rewritten
    return inherit_row_bound(df, result.drop("_turns"))


def compute_rule_usage(
    paths: DataFrame, rules: DataFrame, rewrites: Rewrites
) -> DataFrame:
    """Return the number of paths each `rule_id` changes, and the minimum original path among them.

    Rules are applied sequentially. `rewrites` must hold the text of `rules` in `rule_id` order.
    """
    with_original = paths.toDF("original").withColumn("path", col("original"))
    usage = (
        _apply_rewrites_with_trace(with_original, "path", rewrites)
        .select(explode_outer("_turns").alias("turn"), "original")
        .groupBy("turn")
        .agg(count("*").alias("files_changed"), F.min("original").alias("first_path"))
    )
    numbered_rules = running(
        rules.select("rule_id"), [], ["rule_id"], turn=running_row_number()
    )
    return (
        numbered_rules.join(usage, "turn", "left")
        .fillna(0, ["files_changed"])
        .drop("turn")
    )


def _apply_rewrites_with_trace(
    df: DataFrame, path_col: str, rewrites: Rewrites
) -> DataFrame:
    """Rewrite each path and add `_turns`, the 1-based positions of the rules that changed it.

    Rules are applied in bounded batches, each to the output of the previous batch.
    """
    rules = iter(rewrites)
    batch_size = task_rows(df.sparkSession)
    rewritten = df.withColumn("_turns", array().cast("array<long>"))
    offset = 0
    while batch := list(islice(rules, batch_size)):
        trace = apply_path_rewrites(col(path_col), batch)
        traced = (stage(rewritten) if offset else rewritten).withColumn("_trace", trace)
        rule_positions = expr(
            f"_turns || transform(_trace.numbers, number -> number + {offset + 1}L)"
        )
        rewritten = traced.withColumns(
            {path_col: col("_trace.path"), "_turns": rule_positions}
        ).drop("_trace")
        offset += len(batch)
    return rewritten
