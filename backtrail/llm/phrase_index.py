"""Positional inverted index with phrase and proximity search.

Implemented entirely with Spark functions and joins. Candidate matches come from the postings of a
phrase's rarest term. Intersecting them with the postings of the second rarest term prunes most
candidates, so the long posting lists of common terms are read only for the remaining documents.
Posting lists are joined on document and position, never on the term alone, which avoids hot keys.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
    when,
)

from backtrail.llm.batches import text_or_empty
from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import stage, stage_with_subsets, mark_as_view

# Matches everything except ASCII control characters, whitespace and punctuation.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_MATCH_KEYS = ["doc_no", "phrase_id", "start"]
_LEADING_WORDS = 2


def extract_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index of a corpus. `doc_no` is a surrogate key per row, independent of `doc_id`.

    Attributes:
        postings: `term`, `doc_no` and zero-based `position`.
        documents: `doc_no`, `doc_id` and `n_words`.
        frequencies: `term` and `frequency`, the length of its posting list.
    """

    postings: DataFrame
    documents: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Index every row. If `vocabulary` is given, store postings only for its `term` values."""
        # Each document's first entry carries its metadata, so texts are tokenized only once.
        is_first = coalesce("position", lit(0)) == 0
        entries = (
            docs.select("doc_id", extract_words(text_or_empty()).alias("words"))
            .withColumns(
                {"doc_no": monotonically_increasing_id(), "n_words": size("words")}
            )
            .select("doc_no", "doc_id", "n_words", posexplode_outer("words"))
            .withColumnsRenamed({"pos": "position", "col": "term"})
        )
        if vocabulary is not None:
            vocab_terms = vocabulary.select(
                "term", lit(True).alias("wanted")
            ).distinct()
            entries = lookup_join(
                entries, vocab_terms, ["term"], "left", salt_by=["doc_id", "position"]
            )
            entries = entries.withColumn("term", when(col("wanted"), col("term")))
        doc_metadata = when(is_first, struct("doc_id", "n_words")).alias("about")
        filtered = entries.filter(is_first | isnotnull("term"))
        staged = stage(filtered.select("term", "doc_no", "position", doc_metadata))
        postings = staged.filter(isnotnull("term")).drop("about")
        documents = staged.filter(isnotnull("about.n_words")).select(
            "doc_no", "about.*"
        )
        frequencies = postings.groupBy("term").agg(count("*").alias("frequency"))
        return cls(postings, documents, frequencies)

    def save(self, path: str) -> None:
        """Write the index to a new directory, sorted by term. Long posting lists span files."""
        self.postings.orderBy("term", "doc_no", "position").write.parquet(
            f"{path}/postings"
        )
        self.documents.write.parquet(f"{path}/documents")
        self.frequencies.write.parquet(f"{path}/frequencies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index written by `save`."""
        tables = ("postings", "documents", "frequencies")
        return cls(*(spark.read.parquet(f"{path}/{table}") for table in tables))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, whose rows have a unique `phrase_id` and a `words` array.

        The position of the rarest word (the first one on ties) determines the match's `start`.
        Every other word must be within `slop` positions of its expected position. Returns `doc_no`,
        `phrase_id`, `start`, `length` and `drift`, the sum of those displacements, which is 0 for
        an exact match. Empty phrases never match.
        """
        if slop < 0:
            raise ValueError(f"the slop must not be negative: {slop}")
        phrase_terms = stage(self._by_rarity(phrases))

        def filter_terms(condition: str) -> DataFrame:
            return mark_as_view(phrase_terms, phrase_terms.filter(condition))

        is_short = col("length") <= _LEADING_WORDS
        starts = self._shared_starts(filter_terms(f"rarity <= {_LEADING_WORDS}"), slop)
        candidates, unverified = stage_with_subsets(starts, ~is_short)
        candidate_postings = lookup_join(
            self.postings, unverified, ["doc_no"], "left_semi"
        )
        verified = _verify_candidates(
            unverified,
            filter_terms(f"rarity > {_LEADING_WORDS}"),
            candidate_postings,
            slop,
        )
        return candidates.filter(is_short).unionByName(verified)

    def _shared_starts(self, phrase_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the posting lists of each phrase's two rarest terms, aligned by their offsets."""
        term_matches = lookup_join(self.postings, phrase_terms, ["term"]).withColumn(
            "start", col("position") - col("offset")
        )
        anchors = term_matches.filter("rarity = 1").select(*_MATCH_KEYS, "length")
        second_terms = (
            term_matches.filter("rarity = 2")
            .select(*_MATCH_KEYS)
            .withColumnRenamed("start", "moved")
        )
        pairs = (
            _explode_shifts(anchors, slop)
            .withColumn("moved", col("start") + col("shift"))
            .join(second_terms, ["doc_no", "phrase_id", "moved"])
            .groupBy(*_MATCH_KEYS, "length")
            .agg(F.min(F.abs("shift")).alias("drift"))
        )
        return pairs.unionByName(
            anchors.filter("length = 1").withColumn("drift", lit(0))
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency, dropping phrases with an unindexed term."""
        words = posexplode("words").alias("offset", "term")
        phrase_terms = phrases.select("phrase_id", size("words").alias("length"), words)
        rarity_window = Window.partitionBy("phrase_id").orderBy("frequency", "offset")
        return (
            lookup_join(phrase_terms, self.frequencies, ["term"], "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn("frequency", first("frequency").over(rarity_window))
            .filter(isnotnull("frequency"))
            .drop("frequency")
        )


def _verify_candidates(
    candidates: DataFrame, phrase_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return the candidates whose remaining terms all occur within `slop` of the expected position."""
    required_terms = lookup_join(
        candidates,
        mark_as_view(phrase_terms, phrase_terms.drop("length")),
        ["phrase_id"],
    )
    return (
        _explode_shifts(required_terms, slop)
        .withColumn("position", col("start") + col("offset") + col("shift"))
        .join(postings, ["doc_no", "position", "term"])
        .groupBy(*_MATCH_KEYS, "length", "drift", "offset")
        .agg(F.min(F.abs("shift")).alias("shift"))
        .groupBy(*_MATCH_KEYS, "length", "drift")
        .agg(F.sum("shift").cast("int").alias("more"), count("*").alias("found"))
        .filter(col("found") + _LEADING_WORDS == col("length"))
        .select(*_MATCH_KEYS, "length", (col("drift") + col("more")).alias("drift"))
    )


def _explode_shifts(df: DataFrame, slop: int) -> DataFrame:
    return df.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
