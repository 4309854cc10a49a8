"""Batch reporting jobs over the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from backtrail.llm import bpe
from backtrail.llm.clustering import cluster_vectors
from backtrail.llm.corpus import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    TRAINING_TOKENIZER,
    WORD_END_TOKENIZER,
    is_held_out,
    read_benchmark,
    read_conversations,
    read_documents,
    read_embeddings,
    read_training_labels,
)
from backtrail.llm.decontamination import find_contamination
from backtrail.llm.language import fit_and_identify_languages
from backtrail.llm.licenses import scan_licenses
from backtrail.llm.near_duplicates import near_duplicate_groups
from backtrail.llm.packing import tokenize_into_pieces, assign_sequences
from backtrail.llm.pii import BASE_ENTITY_TYPE_NAMES, detect_pii, fit_span_model
from backtrail.llm.prefix_trie import build_prefix_trie
from backtrail.llm.quality import fit_line_model, evaluate_quality
from backtrail.llm.tokenizer import load_tokenizer
from backtrail.llm.toxicity import fit_toxicity, score_toxicity


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer = load_tokenizer(TRAINING_TOKENIZER, tokenizer_dir)
    docs = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return assign_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts per base entity type."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(entity_type: str) -> Column:
        return size(F.filter("spans.kind", lambda kind: kind == entity_type)).cast(
            "long"
        )

    docs = read_documents(spark, data_dir)
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            count_spans(entity_type).alias(f"n_{entity_type}")
            for entity_type in BASE_ENTITY_TYPE_NAMES
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group at 80% Jaccard similarity of 4-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, percent=80
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return fit_and_identify_languages(docs, is_training=~is_held_out()).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and the list of all matched licenses."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license", "dice", array_join("licenses", ",").alias("licenses")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and of the text decoded from them."""
    tokenizer = load_tokenizer(WORD_END_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content ratio and whether it passes the filter."""
    docs = read_documents(spark, data_dir)
    model = fit_line_model(docs, read_training_labels(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Return each valid embedding's cluster, with its compactness and a digest of its centroid."""
    vectors = read_embeddings(spark, data_dir).select("vec_id", "embedding")
    assignments, centroids = cluster_vectors(
        vectors, dimensions, clusters, rounds, scale, seed
    )
    digests = array(
        *(sha2(lit(",".join(map(str, centroid))), 256) for centroid in centroids)
    )
    return assignments.withColumn(
        "centroid_sha256", get(digests.cast("array<string>"), "cluster")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match.

    `n_near_items` counts additional items that match only when small word offsets are allowed.
    """
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words, slop).select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def shared_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation prefix with its frequency and the savings from caching it."""
    return build_prefix_trie(read_conversations(spark, data_dir)).nodes
