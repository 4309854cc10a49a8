"""License detection by Dice coefficient over word bigrams, using only Spark built-ins.

A notice is a small part of a document, so every line, every paragraph and the full text are each
compared with the templates. Dice is 2 |P and T| / (|P| + |T|), so a template can only reach the
threshold if its size is close to the passage's; all other templates are pruned by size alone.
A license can also start and end mid-line, so each template is additionally compared with
overlapping windows of about its length, wherever its bigrams occur. Related licenses differ by only
a word or two, so both passage and window matches must contain the template's required bigrams.
The templates are embedded in the query plan as a literal, so no shuffle is needed.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from backtrail.llm.batches import text_or_empty
from backtrail.llm.expressions import let, prefix_scan, with_struct_fields
from backtrail.llm.license_templates import LicenseTemplate, standard_templates

# Matches a copyright line, whose years and holders differ in every copy. The match stops before a
# trailing "all rights reserved" or license notice so that it is preserved.
_COPYRIGHT_NOTICE = (
    r"(?m)^[^\p{L}\p{N}\n]{0,16}(?:copyright *(?:\(c\)|©|[0-9]{4})|©|\(c\) *[0-9]{4})"
    r".*?(?=all rights|licensed under|released under|$)"
)
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_TEMPLATES_SCHEMA = (
    "array<struct<license string, length int, size int,"
    " bigrams array<long>, ends array<long>, telling array<long>, naming array<long>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the best-matching `license`, its `dice` score and a sorted list of all `licenses` found.

    Each passage matches its most similar template, provided the score reaches the threshold. Among
    overlapping windows, only the strongest match is kept. Ties are broken by license sort order. If
    nothing matches, `license` is null, `dice` is 0 and `licenses` is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    preprocessed = _preprocess_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    templates_col = from_json(lit(json.dumps(preprocessed)), _TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in preprocessed for bigram in template["bigrams"]}
    )

    def find_best_match(passage: Column) -> Column:
        def compute_dice(n_shared: Column, template: Column) -> Column:
            return 2 * n_shared / (passage["size"] + template["size"])

        def is_candidate(template: Column) -> Column:
            upper_bound = compute_dice(
                least(template["size"], F.size(passage["known"])), template
            )
            return (upper_bound >= threshold) & _has_required_bigrams(
                passage["known"], template
            )

        def score_template(template: Column) -> Column:
            n_shared = F.size(array_intersect(passage["known"], template["bigrams"]))
            rank = -compute_dice(n_shared, template)
            return struct(rank.alias("rank"), template["license"].alias("license"))

        return array_min(
            transform(F.filter(templates_col, is_candidate), score_template)
        )

    def match_passage(bigrams: Column) -> Column:
        """Return a passage's best match. Only in-vocabulary bigrams can overlap a template."""
        known_bigrams = array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        )
        size = F.size(array_distinct(bigrams)).alias("size")
        return let(
            known_bigrams,
            lambda known_bigrams: when(
                F.size(known_bigrams) > 0,
                let(struct(known_bigrams.alias("known"), size), find_best_match),
            ),
        )

    def summarise_matches(matches: Column) -> Column:
        best_match = array_min(matches)
        return struct(
            best_match["license"].alias("license"),
            coalesce(-best_match["rank"], lit(0.0)).alias("dice"),
            sort_array(array_distinct(matches["license"])).alias("licenses"),
        )

    text = _normalise(text_or_empty())
    passages = let(_strip_copyright_notices(text), _split_passages)
    best_per_passage = transform(
        passages, lambda passage: let(_hash_bigrams(passage), match_passage)
    )
    matches = F.filter(best_per_passage, lambda match: -match["rank"] >= threshold)
    # Window matching includes copyright lines, since a license may follow on the same line.
    windows = let(
        _hash_bigrams(text),
        lambda bigrams: _find_matching_windows(
            bigrams, templates_col, vocabulary, threshold
        ),
    )
    return with_struct_fields(
        docs,
        let(concat(matches, let(windows, _select_best_matches)), summarise_matches),
    )


def _find_matching_windows(
    bigrams: Column, templates_col: Column, vocabulary: list[int], threshold: float
) -> Column:
    """Return matching windows in text order, skipping templates with too few shared bigrams."""

    def search_templates(places: Column, known_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            def can_reach_threshold(n_shared: Column) -> Column:
                return 2 * n_shared / (n_shared + template["size"]) >= threshold

            return (
                can_reach_threshold(F.size(known_bigrams))
                & _has_required_bigrams(known_bigrams, template)
                & arrays_overlap(known_bigrams, template["telling"])
                & let(
                    F.size(array_intersect(known_bigrams, template["bigrams"])),
                    can_reach_threshold,
                )
            )

        def find_template_windows(template: Column) -> Column:
            hit_positions = F.filter(
                places, lambda pos: array_contains(template["bigrams"], bigrams[pos])
            )
            return let(
                let(hit_positions, _consecutive_runs),
                lambda runs: _match_template(bigrams, runs, template, threshold),
            )

        return sort_array(
            flatten(
                transform(F.filter(templates_col, is_candidate), find_template_windows)
            )
        )

    def search_at_positions(places: Column) -> Column:
        known_bigrams = array_distinct(transform(places, lambda pos: bigrams[pos]))
        return let(
            known_bigrams, lambda known_bigrams: search_templates(places, known_bigrams)
        )

    nullable_positions = transform(
        bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)
    )
    return let(
        F.filter(nullable_positions, lambda pos: pos.isNotNull()), search_at_positions
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return forall(template["naming"], lambda bigram: array_contains(bigrams, bigram))


def _consecutive_runs(places: Column) -> Column:
    """Return the `first` and `last` value of each run of consecutive positions."""
    run_starts = F.filter(
        places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        run_starts, run_ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
    )


def _match_template(
    bigrams: Column, runs: Column, template: Column, threshold: float
) -> Column:
    """Return the windows that match a template, given the runs of its bigrams in the text.

    Windows align with run boundaries, since neither splitting a run nor adding other words can
    raise the Dice score. A window missing the template's first or last bigram is treated as at
    least the template's size; otherwise it could score higher by stopping just before a mismatched
    word. It must also contain a distinctive (`telling`) bigram, one used by at most half of the
    licenses, because boilerplate like "distributed under the terms of the" identifies no license.
    """
    max_length = ceil(template["length"] * (2 - threshold) / threshold)

    def adds_new_bigrams(run: Column, first: Column, last: Column) -> Column:
        run_bigrams = _part(bigrams, run["first"], run["last"])
        other_bigrams = _part(bigrams, first, last)
        return F.size(array_except(run_bigrams, other_bigrams)) > 0

    def score_window(start_run: Column, end_run: Column) -> Column:
        first, last = start_run["first"], end_run["last"]
        # Boundary runs must add new bigrams, or adjacent notices would be merged into one window.
        is_minimal = (first == end_run["first"]) | (
            adds_new_bigrams(start_run, start_run["last"] + 1, last)
            & adds_new_bigrams(end_run, first, end_run["first"] - 1)
        )

        def evaluate_match(window: Column) -> Column:
            n_shared = F.size(array_intersect(window, template["bigrams"]))
            has_both_ends = forall(
                template["ends"], lambda bigram: array_contains(window, bigram)
            )
            effective_size = greatest(
                F.size(window), when(~has_both_ends, template["size"])
            )
            rank = -2 * n_shared / (effective_size + template["size"])
            match = struct(rank.alias("rank"), template["license"].alias("license"))
            fields = {"first": first, "last": last, "shared": n_shared, "match": match}
            identifies_license = arrays_overlap(
                window, template["telling"]
            ) & _has_required_bigrams(window, template)
            return when(
                (-rank >= threshold) & identifies_license & is_minimal,
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        length = last - first + 1
        return when(
            2 * length / (length + template["size"]) >= threshold,
            let(array_distinct(_part(bigrams, first, last)), evaluate_match),
        )

    def find_windows_from_run(start_run: Column, i: Column) -> Column:
        lookahead = _part(runs, i, least(i + max_length, F.size(runs) - 1).cast("int"))
        end_runs = F.filter(
            lookahead,
            lambda end_run: end_run["first"] < start_run["first"] + max_length,
        )
        scored = transform(end_runs, lambda end_run: score_window(start_run, end_run))
        return F.filter(scored, lambda window: window.isNotNull())

    return flatten(transform(runs, find_windows_from_run))


def _select_best_matches(windows: Column) -> Column:
    """Greedily select non-overlapping windows, strongest first, and return their matches.

    Strength is the Dice score times the number of shared bigrams, so a modified license outranks a
    shorter one that it quotes verbatim. `windows` must be in text order; each cluster of
    overlapping windows is resolved independently.
    """

    def with_sort_key(window: Column) -> Column:
        sort_key = (window["shared"] * window["match"]["rank"]).alias("order")
        return struct(
            sort_key, *(window[name].alias(name) for name in ("match", "first", "last"))
        )

    def append_if_disjoint(selected: Column, window: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= window["last"]) & (
                window["first"] <= other["last"]
            )

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(window))
        )

    def resolve_cluster(start: Column, stop: Column) -> Column:
        cluster = sort_array(transform(_part(windows, start, stop - 1), with_sort_key))
        selected = let(
            cluster,
            lambda candidates: aggregate(
                candidates, F.slice(candidates, 1, 1), append_if_disjoint
            ),
        )
        return selected["match"]

    def find_cluster_starts(running_max_end: Column) -> Column:
        nullable_starts = transform(
            windows, lambda window, i: when(window["first"] >= running_max_end[i], i)
        )
        return F.filter(nullable_starts, lambda i: i.isNotNull())

    def resolve_clusters(starts: Column) -> Column:
        def get_cluster_stop(i: Column) -> Column:
            return coalesce(get(starts, i + 1), F.size(windows))

        return flatten(
            transform(
                starts, lambda start, i: resolve_cluster(start, get_cluster_stop(i))
            )
        )

    ends = transform(windows, lambda window: window["last"] + 1)
    return let(
        let(prefix_scan(ends, lambda a, b: greatest(a, b)), find_cluster_starts),
        resolve_clusters,
    )


def _part(items: Column, first: Column, last: Column) -> Column:
    """Return items `first` to `last` inclusive. `slice` would copy the whole array each time."""
    return transform(sequence(first, last), lambda i: items[i])


def _normalise(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _strip_copyright_notices(text: Column) -> Column:
    return regexp_replace(text, _COPYRIGHT_NOTICE, "")


def _split_passages(text: Column) -> Column:
    lines = split(text, "\n")
    paragraphs = split(text, _BLANK_LINE)
    return array_distinct(concat(lines, paragraphs, array(text)))


def _hash_bigrams(passage: Column) -> Column:
    """Return the hash of each word bigram. Punctuation is treated only as a word separator."""

    def hash_adjacent_pairs(words: Column) -> Column:
        n_bigrams = greatest(F.size(words) - 1, lit(0))
        left = F.slice(words, 1, n_bigrams)
        right = F.slice(words, 2, n_bigrams)
        return zip_with(left, right, lambda a, b: xxhash64(a, b))

    return let(
        regexp_extract_all(passage, lit(r"[\p{L}\p{N}]+"), 0), hash_adjacent_pairs
    )


def _preprocess_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Normalise and hash the templates with the same Spark expressions used for documents."""
    templates_json = json.dumps([template._asdict() for template in templates])
    schema = "array<struct<license string, text string, naming array<string>>>"
    templates_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )
    text_bigrams = _hash_bigrams(_strip_copyright_notices(_normalise(col("text"))))
    phrase_bigrams = transform(
        "naming", lambda phrase: _hash_bigrams(_normalise(phrase))
    )
    rows = templates_df.select(
        "license", text_bigrams, flatten(phrase_bigrams)
    ).collect()
    license_bigrams = {
        (spdx_id, bigram) for spdx_id, bigrams, _ in rows for bigram in bigrams
    }
    license_counts = Counter(bigram for _, bigram in license_bigrams)
    max_license_count = len({spdx_id for spdx_id, _ in license_bigrams}) / 2
    return [
        {
            "license": spdx_id,
            "length": len(bigrams),
            "size": len(set(bigrams)),
            "bigrams": sorted(set(bigrams)),
            "ends": [bigrams[0], bigrams[-1]],
            "telling": [
                bigram
                for bigram in bigrams
                if license_counts[bigram] <= max_license_count
            ]
            or bigrams,
            "naming": [bigram for bigram in required_bigrams if bigram in bigrams],
        }
        for spdx_id, bigrams, required_bigrams in rows
        if bigrams
    ]
