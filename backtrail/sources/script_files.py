"""Write scripts as human-readable text, keeping each script's statements together and in order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace, when

from backtrail.settings import task_rows
from backtrail.sources.store import Commit


def write_script(
    commit: Commit,
    script_df: DataFrame,
    group_col: str = "db",
    order_col: str = "statement_no",
) -> DataFrame:
    """Write the `script` table and the `script_text` directory, and return the stored table.

    Statements already name their database, so headers are added only for other grouping columns.
    Range partitioning splits a very long script across files to avoid overloading a single task.
    """
    num_files = 1 + commit.put("script", script_df) // task_rows(commit.spark)
    stored_df = commit.read("script")
    line = col("statement")
    if group_col != "db":
        title = regexp_replace(col(group_col).cast("string"), r"\R", " ")
        header = concat(lit(f"-- {group_col} "), title, lit("\n"))
        line = when(col(order_col) == 1, concat(header, line)).otherwise(line)
    partitioned_df = (
        stored_df.repartitionByRange(num_files, group_col, order_col)
        if num_files > 1
        else stored_df.coalesce(1)
    )
    commit.put_text(
        "script_text",
        partitioned_df.sortWithinPartitions(group_col, order_col).select(line),
    )
    return stored_df
