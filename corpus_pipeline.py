"""Pipeline that turns a directory of raw documents into packed training sequences."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backtrail.cli import main
from backtrail.llm import stages
from backtrail.llm.corpus import read_documents
from backtrail.sources.scratch import drop_staged, stage_with_cleanup

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("quality_rules", stages.remove_low_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each stage writes Parquet output that the next one reads.

    Each intermediate result is deleted as soon as the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
        drop_staged(previous_docs)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
