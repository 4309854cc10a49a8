"""Compare indexed path rewriting with a brute-force reference. All paths are synthetic."""

import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, format_string, lit, sort_array

from backtrail.functions.text_index import find_substring_indices, build_trie_pattern
from backtrail.operators.relocation import relocate
from tests.compare import sort_rows, collect_sorted_rows

LETTERS = "abAB\\.$[(é😀 \nxyz-^"


def apply_rules_sequentially(path, rules):
    applied_count = 0
    for old, new in rules:
        if path is not None and old:
            new_path = re.sub(
                re.escape(old), new.replace("\\", "\\\\"), path, flags=re.IGNORECASE
            )
            path, applied_count = new_path, applied_count + (new_path != path)
    return path, applied_count


@given(st.sets(st.text(LETTERS, min_size=1, max_size=4), min_size=1), st.text(LETTERS))
def test_trie_pattern_matches_longest_prefix(keys, value):
    match = re.match(build_trie_pattern(sorted(keys)), value)
    assert (match and match[0]) == max(
        filter(value.startswith, keys), key=len, default=None
    )


@pytest.mark.parametrize("others", [0, 50])
def test_finds_overlapping_duplicate_and_prefix_substrings(spark, others):
    substrings = [
        "abc",
        "ab",
        "",
        "bcd",
        "ab",
        "cb",
        "d",
        "abcde",
        "\0",
        *map(str, range(others)),
    ]
    indices_col = sort_array(
        array_distinct(find_substring_indices(lit("abcd\0"), substrings))
    )
    assert spark.range(1).select(indices_col).first()[0] == [0, 1, 3, 4, 6, 8]


@pytest.mark.parametrize("count", [1, 9, 600])
def test_chained_and_reverting_rules_apply_in_order(spark, count):
    rng = random.Random(count)

    def generate_text(min_length, max_length):
        weights = [6] * 4 + [1] * (len(LETTERS) - 4)
        return "".join(
            rng.choices(LETTERS, weights, k=rng.randint(min_length, max_length))
        )

    rules = [
        (old := generate_text(2, 4), generate_text(len(old) - 1, len(old)))
        for _ in range(count - 1)
    ]
    rules.insert(count // 2, ("q" * 250 + "!", "long"))
    paths = [
        None,
        "",
        "Q" * 260,
        "Q" * 255 + "!",
        *(generate_text(0, 30) for _ in range(300)),
    ]
    paths_df = spark.createDataFrame(list(enumerate(paths)), "n int, path string")
    expected = [
        (n, *apply_rules_sequentially(path, rules)) for n, path in enumerate(paths)
    ]
    assert collect_sorted_rows(relocate(paths_df, "path", rules, "rules")) == sort_rows(
        expected
    )


def test_long_rule_chain_applies_to_single_path(spark):
    rules = [(f"<{n}>", f"<{n + 1}>") for n in range(513)]
    relocated_df = relocate(spark.sql("SELECT '<0>' AS path"), "path", rules, "rules")
    assert collect_sorted_rows(relocated_df) == [("<513>", 513)]


def test_runtime_scales_sublinearly_with_rule_count(spark):
    path_col = format_string(
        r"\\vault-%d.example\sqlbak\db%d\log.trn", col("id") % 10, "id"
    )
    paths_df = spark.range(40_000, numPartitions=1).select(path_col.alias("path"))

    def measure_runtime(rule_count):
        rules = [
            (rf"\\VAULT-{n}.example", rf"\\standby-{n}.example")
            for n in range(rule_count)
        ]
        start_time = time.perf_counter()
        (applied_count,) = (
            relocate(paths_df, "path", rules, "rules").agg(F.sum("rules")).first()
        )
        assert applied_count == 40_000
        return time.perf_counter() - start_time

    baseline_seconds = measure_runtime(10)
    assert min(measure_runtime(1_000), measure_runtime(1_000)) < 5 * baseline_seconds
