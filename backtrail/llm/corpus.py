"""Readers for the tables in a corpus directory, and settings for the jobs that process them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_END_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (`doc_id`, `text`, `lang`, `source`, `n_chars`)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (`vec_id`, `embedding`)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`), which must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table (`conv_id`, `turn`, `role`, `text`)."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels (`doc_id`, `quality`, `toxic`), excluding the holdout set."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
