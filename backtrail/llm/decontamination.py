"""Detect benchmark contamination in a training corpus using a phrase index.

A benchmark has `item_id` and `text` columns. Items with a null id or no words are ignored, and
rows that share an id are treated as separate texts of the same item.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from backtrail.llm.batches import text_or_empty
from backtrail.llm.expressions import let
from backtrail.llm.phrase_index import PhraseIndex, extract_words
from backtrail.scaling.joins import join_many_to_many, lookup_join
from backtrail.sources.scratch import inherit_row_bound, stage


def find_contamination(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Find benchmark n-grams in each document of a corpus or its saved index.

    Return `doc_id`, `n_words` and three sorted arrays. `spans` holds the word ranges
    [`start`, `end`) covered by exact n-gram matches, and `item_ids` holds the matching items.
    `near_item_ids` holds additional items that match only within `slop`, as defined by
    `PhraseIndex.find`. Each row is evaluated independently, even if its id is null or duplicated.
    Null text is treated as empty. Other columns are dropped.
    """
    ngrams = stage(build_benchmark_windows(benchmark, ngram_size))
    distinct_ngrams = ngrams.select("words").distinct()
    phrases = stage(
        distinct_ngrams.withColumn("phrase_id", monotonically_increasing_id())
    )
    if isinstance(corpus, DataFrame):
        corpus = PhraseIndex.build(
            corpus, phrases.select(explode("words").alias("term"))
        )
    matches = stage(corpus.find(phrases, slop))
    phrase_items = lookup_join(ngrams, phrases, ["words"]).select(
        "phrase_id", "item_id"
    )
    matched_items = _collect_matched_items(
        matches, inherit_row_bound(ngrams, phrase_items)
    )
    doc_matches = matched_items.join(
        _merge_match_spans(matches.filter("drift = 0")), "doc_no", "left"
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in doc_matches.columns[1:]
    )
    joined = corpus.documents.join(doc_matches, "doc_no", "left")
    return joined.select("doc_id", col("n_words").cast("long"), *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents whose id has an exact or near match. Rows with a null id are kept."""
    report = find_contamination(docs, benchmark, ngram_size, slop)
    contaminated = report.filter(size("item_ids") + size("near_item_ids") > 0)
    return lookup_join(
        docs, contaminated, ["doc_id"], "left_anti", salt_by=["text"]
    ).select(*docs.columns)


def build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of each `item_id` as `words`.

    A text with fewer than `ngram_size` words yields a single, shorter n-gram.
    """
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word, not {ngram_size}")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, ngram_size))

    ngrams = explode(let(extract_words(text_or_empty()), build_ngrams)).alias("words")
    item_ngrams = benchmark.filter(isnotnull("item_id")).select("item_id", ngrams)
    return item_ngrams.filter(size("words") > 0).distinct()


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("item_id"))))

    drift = col("drift")
    min_drift = F.min("drift").alias("drift")
    best_matches = inherit_row_bound(
        matches, matches.groupBy("doc_no", "phrase_id").agg(min_drift)
    )
    return (
        join_many_to_many(best_matches, phrase_items, ["phrase_id"])
        .groupBy("doc_no", "item_id")
        .agg(min_drift)
        .groupBy("doc_no")
        .agg(
            collect_item_ids(drift == 0).alias("item_ids"),
            collect_item_ids(drift > 0).alias("near_item_ids"),
        )
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans. Document length bounds the match count."""
    start = col("start")
    end = col("start") + col("length")
    doc_window = Window.partitionBy("doc_no").orderBy("start", "length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opening", when(start > coalesce(prev_max_end, lit(-1)), start)
        )
        .select(
            "doc_no", F.max("opening").over(doc_window).alias("start"), end.alias("end")
        )
        .groupBy("doc_no", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_no")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
