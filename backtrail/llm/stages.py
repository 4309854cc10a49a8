"""Pipeline stages that transform raw documents into training sequences.

Each stage takes the output of the previous one. Supervised models are trained on data read from
the corpus directory, so they are unaffected by upstream filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    length,
    size,
    struct,
    when,
)

from backtrail.llm.corpus import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    TRAINING_TOKENIZER,
    read_documents,
    read_training_labels,
)
from backtrail.llm.near_duplicates import drop_near_duplicates
from backtrail.llm.packing import tokenize_into_pieces, assign_sequences
from backtrail.llm.pii import detect_pii, fit_span_model, redact
from backtrail.llm.quality import fit_line_model, evaluate_quality
from backtrail.llm.tokenizer import load_tokenizer
from backtrail.llm.toxicity import fit_toxicity, score_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below `TOXICITY_THRESHOLD`. Null and empty texts are kept."""
    model = fit_toxicity(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return (
        score_toxicity(_wrap_row_in_struct(docs), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return documents that pass the quality rules, unchanged. Null and empty texts are dropped."""
    model = fit_line_model(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return (
        evaluate_quality(_wrap_row_in_struct(docs), model)
        .filter("kept")
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id.

    Texts without words are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars`, if present, for redacted rows.

    Null and empty texts pass through unchanged, and duplicate rows are preserved.
    """
    detected_df = detect_pii(_wrap_row_in_struct(docs), fit_span_model(docs))
    redacted_text = when(size("spans") > 0, redact(col("text"), col("spans")))
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("redacted"), "row.n_chars"))
    redacted_df = detected_df.select(
        "row", explode(array(redacted_text)).alias("redacted")
    )
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row into pieces with their token `ids`, checksum and sequence position.

    A null or empty text yields one piece containing only the end-of-document token. `doc_id` is
    the only input column retained.
    """
    tokenizer = load_tokenizer(TRAINING_TOKENIZER)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return assign_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so results cannot overwrite the inputs."""
    return docs.select("text", struct("*").alias("row"))
