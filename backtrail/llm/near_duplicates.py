"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each is indexed under every (coordinate, value) entry of its signature. Documents with too few
   shared entries are pruned. For the rest, the prefix is the entries with the shortest posting lists.
3. Every posting list has a leader, and each document is assigned to its most frequent leader. A
   leader's documents are hashed into buckets of bounded size, and each bucket is searched together
   with its leader. This connects a group of near duplicates of any size in linear time.
4. Buckets not known to be connected are joined on their prefix entries, and pairs with enough
   collisions are also searched, so the result does not depend on the choice of leaders.
5. A hot entry shared by many unconnected buckets (e.g. pages from one template) would pair them
   all. Its documents are joined on their rarest shingles instead, with no loss of recall.

Each search counts collisions by prefix filtering and skip merging, then verifies the candidates on
their full shingle sets. Document pairs are never materialised as rows; a task returns at most one
edge per document.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from backtrail.llm.batches import Results, text_or_empty, with_batch_results
from backtrail.llm.components import connected_components
from backtrail.llm.minhash import MinHash, merge_similar_sets
from backtrail.scaling.joins import salted_join, join_many_to_many, lookup_join
from backtrail.settings import parallelism, task_rows
from backtrail.sources.scratch import (
    ensure_row_bound,
    inherit_row_bound,
    stage,
    stage_with_cleanup,
    mark_as_view,
)

# Each document counts as at least this many shingles, which also bounds a bucket's row count.
_MIN_DOC_BUCKET_WEIGHT = 1000
# An entry is a hot key if more than this many of its sub-buckets are outside its largest cluster.
_OUTSIDER_THRESHOLD = 2


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = 96,
    miss_rate: float = 1e-7,
    shelf_shingles: int = 250_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per id, with only `doc_id`, `n_shingles`, `component_id` and `kept`.
    `component_id` is the lowest id in the component, and `kept` is true for that document.

    Text is split on ASCII whitespace, with A to Z lower-cased. Its shingles are the distinct runs
    of `shingle_words` words. A shorter text is a single shingle, and a text without words matches
    nothing. Two documents match if their Jaccard similarity is at least `percent`; a pair exactly
    at the threshold is missed with a probability of at most `miss_rate`.

    Rows with a null id are dropped. Rows with the same id count as one document; if their texts
    differ, one is chosen deterministically. `shelf_shingles` is the target bucket size in shingles
    and only affects how the work is partitioned.
    """
    minhash = MinHash.of(shingle_words, percent, coordinates, miss_rate)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    sketches = stage(_compute_sketches(texts, minhash))
    members = stage(_with_representatives(sketches))
    prefixes = stage(
        _compute_prefixes(_filter_representative_sketches(sketches, members), minhash)
    )
    sets = stage(_compute_shingle_sets(texts, members, prefixes, minhash))

    intra_bucket = stage(
        _match_within_buckets(
            _assign_buckets(prefixes, sets, shelf_shingles), sets, minhash
        )
    )
    cross_bucket = _search(
        _candidate_bucket_pairs(intra_bucket, prefixes, sets, minhash), sets, minhash
    )
    edges = (
        intra_bucket.unionByName(cross_bucket)
        .select("doc_id", "root")
        .filter("root < doc_id")
    )
    components = connected_components(edges.toDF("high", "low"))

    labels = mark_as_view(components, components.toDF("representative", "lowest"))
    component_id = coalesce("lowest", "representative")
    return lookup_join(members, labels, ["representative"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row for the lowest document id in each group from `near_duplicate_groups`."""
    canonical_docs = stage_with_cleanup(
        lambda: near_duplicate_groups(docs, **options).filter("kept")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    ranked = rows.join(canonical_docs, "doc_id", "left_semi").withColumn(
        "turn", row_number
    )
    return ranked.filter("turn = 1").select("row.*")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Results:
        sets = list(minhash.shingle_sets(batch))
        return {
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "n_shingles": [len(shingles) for shingles in sets],
            "signature": [minhash.signature(shingles) for shingles in sets],
        }

    schema = "digest binary, n_shingles long, signature array<long>"
    return with_batch_results(texts, sketch_batch, schema).drop("text")


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per id, with the lowest id that has the same non-empty shingle set."""
    chosen = F.min(struct("digest", "n_shingles")).alias("chosen")
    documents = stage(
        sketches.groupBy("doc_id").agg(chosen).select("doc_id", "chosen.*")
    )
    duplicates = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(documents, duplicates, ["digest"], "left").select(
        *documents.columns, coalesce("lowest", "doc_id").alias("representative")
    )


def _filter_representative_sketches(
    sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep only the sketches of representatives.

    Uses an anti join because non-representatives are far fewer and can often be broadcast.
    """
    keys = ["doc_id", "digest"]
    excluded = sketches.select(*keys).join(
        members.filter("doc_id = representative"), keys, "left_anti"
    )
    return lookup_join(sketches, excluded, keys, "left_anti")


def _compute_prefixes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate documents with their `shared` and `prefix` signature entries.

    Entries unique to a document are the rarest, so they count as the start of its prefix.
    `centrality` is high for the document most similar to the rest of its group.
    """
    posting_cols = ["doc_id", explode("signature").alias("entry")]
    is_unique = col("length") == 1
    # One pass computes both shared posting list lengths and per-document counts of unique entries.
    counts = stage(
        sketches.select(*posting_cols)
        .groupBy("entry")
        .agg(count("*").alias("length"), F.min("doc_id").alias("doc_id"))
        .groupBy(
            is_unique.alias("is_private"), expr("if(length = 1, doc_id, entry) AS key")
        )
        .agg(F.sum("length").alias("length"))
    )
    lengths = counts.filter(~col("is_private")).select(
        col("key").alias("entry"), "length"
    )
    cannot_match = col("is_private") & (
        col("length") > minhash.coordinates - minhash.matches
    )
    pruned_ids = counts.filter(cannot_match).select(col("key").alias("doc_id"))
    candidate_ids = sketches.select("doc_id").join(pruned_ids, "doc_id", "left_anti")
    postings = lookup_join(sketches, candidate_ids, ["doc_id"], "left_semi").select(
        *posting_cols
    )
    suffix_length = minhash.coordinates - minhash.prefix_length
    return (
        salted_join(postings, lengths, ["entry"])
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("length", "entry"))).alias("shared"),
            F.sum(F.round(100 * log("length"))).alias("centrality"),
        )
        .filter(size("shared") >= minhash.matches)
        .select(
            "doc_id",
            "centrality",
            col("shared.entry").alias("shared"),
            F.slice("shared.entry", 1, size("shared") - suffix_length).alias("prefix"),
        )
    )


def _compute_shingle_sets(
    texts: DataFrame, members: DataFrame, prefixes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute `shingles` for candidates only; the sets are too large to store for all documents."""

    def shingle_batch(batch: pa.Array) -> Results:
        sets = list(minhash.shingle_sets(batch.field("text")))
        digests = zip(
            map(xxhash.xxh3_128_digest, sets), batch.field("digest").to_pylist()
        )
        return {
            "shingles": [
                s.tobytes() if a == b else None for s, (a, b) in zip(sets, digests)
            ]
        }

    candidates = lookup_join(members, prefixes, ["doc_id"], "left_semi")
    rows = lookup_join(texts, inherit_row_bound(prefixes, candidates), ["doc_id"])
    sets = with_batch_results(
        rows, shingle_batch, "shingles binary", of=struct("text", "digest")
    )
    return sets.groupBy("doc_id", "n_shingles").agg(F.max("shingles").alias("shingles"))


def _assign_buckets(
    prefixes: DataFrame, sets: DataFrame, shelf_shingles: int
) -> DataFrame:
    """Assign each document a `leader` and one of that leader's hash buckets (`shelf`)."""
    postings = prefixes.select("doc_id", "centrality", explode("shared").alias("entry"))
    leaders = postings.groupBy("entry").agg(
        F.max(struct("centrality", "doc_id")).alias("leader")
    )
    doc_leaders = stage(
        lookup_join(postings, leaders, ["entry"])
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.max(struct("count", "leader"))["leader"]["doc_id"].alias("leader"))
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    total_weight = F.sum(greatest("n_shingles", lit(_MIN_DOC_BUCKET_WEIGHT)))
    bucket_counts = doc_leaders.groupBy("leader").agg(
        ceil(total_weight / shelf_shingles).alias("shelves")
    )
    return lookup_join(
        doc_leaders, inherit_row_bound(doc_leaders, bucket_counts), ["leader"]
    ).select("doc_id", "leader", pmod(xxhash64("doc_id"), "shelves").alias("shelf"))


def _match_within_buckets(
    bucketed: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Search each bucket together with its leader, flagged `is_guest` if from another bucket."""
    assignments = (
        bucketed.select(
            array("leader", "shelf").alias("group"),
            posexplode(array("doc_id", "leader")).alias("is_guest", "doc_id"),
        )
        .groupBy("group", "doc_id")
        .agg(F.min("is_guest").cast("boolean").alias("is_guest"))
    )
    doc_id = col("doc_id")
    return _search(
        assignments.withColumns({"root": doc_id, "side": doc_id}), sets, minhash
    )


def _candidate_bucket_pairs(
    bucket_matches: DataFrame, prefixes: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the documents of every sub-bucket pair that may contain a new match.

    Each bucket has two sub-buckets (`half`): the documents connected to its leader, and the rest.
    All of a leader's connected sub-buckets form one cluster (`circle`). Within a posting list,
    sub-buckets of the largest cluster are not joined with each other, so the cost scales with the
    number of documents outside that cluster.
    """
    leader = col("group")[0]
    bucket = col("group")[1]
    is_connected = col("is_led")
    assignments = bucket_matches.filter(~col("is_guest")).select(
        "doc_id",
        "root",
        array(leader, bucket, is_connected.cast("long")).alias("half"),
        array(leader, when(is_connected, -1).otherwise(bucket)).alias("circle"),
    )
    entries = assignments.join(prefixes, "doc_id").withColumn(
        "entry", explode("prefix")
    )
    postings = _cross_component_postings(entries.withColumn("is_core", lit(True)), 1)
    is_hot = col("outsiders") > _OUTSIDER_THRESHOLD
    if not (hot_postings := mark_as_view(postings, postings.filter(is_hot))).isEmpty():
        hot_docs = (
            lookup_join(entries, hot_postings, ["entry"], "left_semi")
            .select(*assignments.columns)
            .distinct()
        )
        rare_shingles = _index_rarest_shingles(
            lookup_join(sets, hot_docs, ["doc_id"]), minhash
        )
        shingle_postings = _cross_component_postings(
            rare_shingles, minhash.prefix_collisions
        )
        postings = stage(postings.filter(~is_hot).unionByName(shingle_postings))
    minority_postings = postings.filter(~col("is_inside")).selectExpr(
        "entry",
        "half AS other_half",
        "circle AS other_circle",
        "is_core AS other_is_core",
    )
    pairs = (
        join_many_to_many(
            mark_as_view(postings, minority_postings), postings, ["entry"]
        )
        .filter("circle != other_circle AND (is_inside OR half < other_half)")
        .filter("is_core OR other_is_core")
        .filter(F.slice("half", 1, 2) != F.slice("other_half", 1, 2))
        .groupBy(sort_array(array("half", "other_half")).alias("halves"))
        .agg(F.sum("weight").alias("collisions"))
        .filter(col("collisions") >= minhash.prefix_collisions)
        .select(
            flatten("halves").alias("group"), posexplode("halves").alias("side", "half")
        )
    )
    paired = join_many_to_many(
        mark_as_view(bucket_matches, assignments), pairs, ["half"]
    )
    return paired.select(
        "group", "doc_id", "root", "side", lit(False).alias("is_guest")
    )


def _cross_component_postings(entries: DataFrame, weight: int) -> DataFrame:
    """Return the sub-bucket postings of entries that span multiple clusters.

    Sharing one of these entries counts as `weight` collisions.
    """
    postings = stage(entries.select("entry", "half", "circle", "is_core").distinct())
    largest = F.max(struct("count", "circle"))
    n_outside = F.sum("count") - F.max("count")
    shared_entries = (
        postings.groupBy("entry", "circle")
        .agg(count("*").alias("count"), count_if("is_core").alias("cores"))
        .groupBy("entry")
        .agg(
            largest.alias("largest"),
            n_outside.alias("outsiders"),
            F.sum("cores").alias("cores"),
        )
        .filter("outsiders > 0 AND cores > 0")
        .drop("cores")
    )
    new_cols = {
        "is_inside": col("circle") == col("largest.circle"),
        "weight": lit(weight),
    }
    return stage(
        lookup_join(postings, shared_entries, ["entry"])
        .withColumns(new_cols)
        .drop("largest")
    )


def _index_rarest_shingles(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Index each sub-bucket by its documents' rarest shingles, stored as `entry`.

    Counts are pre-aggregated per sub-bucket, so a template shingle produces one row in each.
    Shingles unique to a document are the rarest, and for most pages they fill the entire prefix.
    """

    def build_postings(keys: pa.Table, entries: np.ndarray) -> pa.Table:
        repeated = keys.take(np.zeros(len(entries), int))
        return repeated.append_column("entry", [entries.view(np.int64)])

    def count_shingles(group: pa.Table) -> pa.Table:
        entries, counts = np.unique(
            np.concatenate(_unpack_shingles(group)), return_counts=True
        )
        return build_postings(group.select(["half"]), entries).append_column(
            "count", [counts]
        )

    def select_rarest(group: pa.Table, freqs: pa.Table) -> pa.Table:
        shared = freqs["entry"].to_numpy().view(np.uint64)
        totals = freqs["total"].to_numpy()
        entries, is_core = minhash.rarest(_unpack_shingles(group), shared, totals)
        return build_postings(group.select(["half", "circle"]), entries).append_column(
            "is_core", [is_core]
        )

    def group_by_sub_bucket(rows: DataFrame) -> GroupedData:
        return rows.repartition(parallelism(rows.sparkSession), "half").groupBy("half")

    sub_buckets = group_by_sub_bucket(stage(sets.select("half", "circle", "shingles")))
    counts = stage(
        sub_buckets.applyInArrow(
            count_shingles, "half array<long>, entry long, count long"
        )
    )
    shared = (
        counts.groupBy("entry").agg(F.sum("count").alias("total")).filter("total > 1")
    )
    with_totals = sub_buckets.cogroup(
        group_by_sub_bucket(lookup_join(counts, shared, ["entry"]))
    )
    schema = "half array<long>, circle array<long>, entry long, is_core boolean"
    return with_totals.applyInArrow(select_rarest, schema)


def _unpack_shingles(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(raw, np.uint64) for raw in rows["shingles"].to_pylist()]


def _search(seats: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Update each document's `root` to the minimum root connected to it within its `group`.

    `seats` holds the document-to-group assignments. `is_led` flags documents connected to the
    leader, whose id is the first element of the group key.
    """

    def search_group(rows: pa.Table) -> pa.Table:
        shingles = _unpack_shingles(rows)
        roots = merge_similar_sets(
            shingles, rows["root"].to_numpy(), rows["side"].to_numpy(), minhash
        )
        is_leader = rows["doc_id"].to_numpy() == rows["group"][0][0].as_py()
        passthrough = {name: rows[name] for name in ("group", "doc_id", "is_guest")}
        return pa.table(
            {**passthrough, "root": roots, "is_led": np.isin(roots, roots[is_leader])}
        )

    spark, sets, (seats, row_bound) = (
        sets.sparkSession,
        sets.drop("n_shingles"),
        ensure_row_bound(seats),
    )
    is_small = row_bound <= task_rows(spark)
    joined = (
        lookup_join(sets, seats, ["doc_id"])
        if is_small
        else salted_join(seats, sets, ["doc_id"])
    )
    schema = (
        "group array<long>, doc_id long, is_guest boolean, root long, is_led boolean"
    )
    groups = joined.repartition(parallelism(spark), "group").groupBy("group")
    return groups.applyInArrow(search_group, schema)
