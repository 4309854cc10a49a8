"""Document fingerprinting by consistent weighted sampling (Ioffe 2010), using only Spark built-ins.

The terms of a text are its word bigrams, weighted by frequency. Two signatures match at any given
position with a probability equal to the texts' generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the per-term maximum weights.

For each position, a term of weight w draws r and c from Gamma(2, 1) and b uniformly. Its level is
t = floor(ln(w) / r + b), and the term with the smallest a = c / exp(r (t - b + 1)) is sampled.
Here those draws are derived from three uniform hashes x, y and z, with the same joint distribution:

    c = -ln(x y)        r = ln(c / -ln x) - ln z        b = -ln z / r

Then exp(-a) = x ^ exp(-r t). This reduces to x at level 0, so the many terms that occur once need
no logarithm. The value also identifies its term and level, so a single `max` per position selects
the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    get,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from backtrail.llm.batches import text_or_empty
from backtrail.llm.expressions import let

SIGNATURE_LENGTH = 64


def compute_fingerprints(
    docs: DataFrame, by: Sequence[str] = ("doc_id",), samples: int = SIGNATURE_LENGTH
) -> DataFrame:
    """Return one row per key, with only the `by` columns and a `signature` of `samples` integers.

    Case and whitespace differences are ignored, and all texts without words share a signature.
    Duplicate rows produce a single result. Different texts with the same key, which may be null,
    are treated as one text in which each term has its maximum weight.
    """
    return compute_weighted_minhash(docs, weighted_terms(text_or_empty()), by, samples)


def compute_weighted_minhash(
    df: DataFrame, terms: Column, by: Sequence[str], samples: int
) -> DataFrame:
    """Compute signatures like `compute_fingerprints` for arbitrary term weights, such as TF-IDF.

    `terms` is an array of structs with an integer `term` and a positive `weight`. Terms are
    aggregated into signatures map-side and are never shuffled.
    """
    key_cols = [f"key_{i}" for i in range(len(by))]
    exploded = df.select(*by, inline_outer(terms)).toDF(*key_cols, "term", "weight")
    sample_exprs = (
        f"hash(max({_term_priority_sql(position)}))" for position in range(samples)
    )
    signature = expr(f"array({', '.join(sample_exprs)})")
    return exploded.groupBy(*key_cols).agg(signature).toDF(*by, "signature")


def weighted_terms(text: Column) -> Column:
    """Return the hash and count of each distinct word bigram, padding both ends of the text."""

    def hash_and_sort_bigrams(words: Column) -> Column:
        padding = array(lit(""))
        left = concat(padding, words)
        right = concat(words, padding)
        return sort_array(zip_with(left, right, lambda a, b: xxhash64(a, b)))

    def run_length_encode(terms: Column) -> Column:
        def encode_run(run_ends: Column, i: Column) -> Column:
            start = coalesce(get(run_ends, i - 1), lit(0))
            return struct(
                terms[start].alias("term"), (run_ends[i] - start).alias("weight")
            )

        positions = sequence(lit(1), size(terms))
        run_ends = F.filter(
            positions, lambda end: ~get(terms, end).eqNullSafe(terms[end - 1])
        )
        return let(
            run_ends, lambda ends: transform(ends, lambda _, i: encode_run(ends, i))
        )

    return let(
        let(regexp_extract_all(lower(text), lit(r"\S+"), 0), hash_and_sort_bigrams),
        run_length_encode,
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of positions at which two signatures match."""
    matches = zip_with(signature, other, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as eight hexadecimal digits per position."""
    digits = transform(signature, lambda n: F.right(lpad(F.hex(n), 16, "0"), lit(8)))
    return lower(array_join(digits, ""))


def _term_priority_sql(position: int) -> str:
    """Build the SQL expression for a term's priority, exp(-a), at one signature position."""
    x, y, z = (
        f"((shiftrightunsigned(xxhash64({3 * position + draw}, term), 12) + 0.5D) * {2.0**-52!r}D)"
        for draw in range(3)
    )
    r = f"ln((1 + ln({y}) / ln({x})) / {z})"
    return f"if(weight = 1, {x}, pow({x}, exp(-{r} * floor(ln(weight / {z}) / {r}))))"
