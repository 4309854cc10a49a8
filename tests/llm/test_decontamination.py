"""Test phrase index matches against a brute-force scan. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from backtrail.llm.decontamination import drop_contaminated, find_contamination
from backtrail.llm.phrase_index import PhraseIndex
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, words


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(doc_words, phrase, frequency, slop):
    """Yield the start position and total word displacement of each phrase match in a document."""
    anchor = min(range(len(phrase)), key=lambda offset: frequency[phrase[offset]])
    word_at = dict(enumerate(doc_words))
    for start in (
        pos - anchor for pos, word in word_at.items() if word == phrase[anchor]
    ):
        shifts = [
            [
                abs(shift)
                for shift in range(-slop, slop + 1)
                if word_at.get(pos + shift) == word
            ]
            for pos, word in enumerate(phrase, start)
        ]
        if all(shifts):
            yield start, sum(map(min, shifts))


def reference_contamination(ids, texts, items, window_size, slop):
    frequency = Counter(word for text in texts for word in plain_words(text))
    tokenized = [
        (item_id, plain_words(text)) for item_id, text in items if item_id is not None
    ]
    starts = (
        (i, w, n)
        for i, w in tokenized
        if w
        for n in range(max(len(w) - window_size, 0) + 1)
    )
    windows = [
        (item_id, item_words[n : n + window_size]) for item_id, item_words, n in starts
    ]
    for doc_id, doc_words in zip(ids, map(plain_words, texts)):
        matches = [
            (i, w, *m)
            for i, w in windows
            for m in reference_phrase_matches(doc_words, w, frequency, slop)
        ]
        covered = {
            start + n
            for _, w, start, distance in matches
            if not distance
            for n in range(len(w))
        }
        starts, ends = (
            sorted(n for n in covered if n + step not in covered) for step in (-1, 1)
        )
        exact_ids = {item_id for item_id, *_, distance in matches if not distance}
        near_ids = {item_id for item_id, *_ in matches} - exact_ids
        spans = [(start, end + 1) for start, end in zip(starts, ends)]
        yield doc_id, len(doc_words), sorted(exact_ids), sorted(near_ids), spans


def make_benchmark_df(session, items):
    ids, texts = zip(*items) if items else ((), ())
    columns = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return session.createDataFrame(
        pa.table(columns | {"words": pa.repeat(1, len(ids))})
    )


@pytest.fixture(scope="module")
def check(spark, corpus):
    def assert_matches_reference(
        texts, items, window_size, slop, ids=None, session=spark, **columns
    ):
        ids = range(len(texts)) if ids is None else ids
        docs = corpus(texts, ids, session, **columns)
        actual = collect_sorted_rows(
            find_contamination(
                docs, make_benchmark_df(session, items), window_size, slop
            )
        )
        assert actual == sort_rows(
            reference_contamination(ids, texts, items, window_size, slop)
        )
        return actual

    return assert_matches_reference


def test_finds_exact_and_near_matches(check):
    texts = [
        "So, ONE two-three four; five!",
        "one two and three four",
        "four three two one one",
    ]
    assert check(texts, [(10, "One two three four five"), (9, "so")], 4, 1) == [
        (0, 6, [9, 10], [], [(0, 6)]),
        (1, 5, [], [10], []),
        (2, 5, [], [], []),
    ]


@pytest.mark.parametrize(("session", "slop"), [("spark", 0), ("cramped", 2)])
def test_small_vocabulary_matches_brute_force(request, check, session, slop):
    rng = random.Random(slop)
    vocabulary = words(45, seed=1)

    def random_text(max_words):
        weights = [1 / rank**1.5 for rank in range(1, len(vocabulary) + 1)]
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, max_words)))

    items = [(n, random_text(9)) for n in range(25)] + [(99, " ".join(vocabulary))]
    texts = [
        f"{random_text(30)} {rng.choice(items)[1]} {random_text(30)}" for _ in range(60)
    ]
    check(texts, items, 5, slop, session=request.getfixturevalue(session))


def test_edge_case_rows_are_matched_independently(check):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "CAFÉ café"),
        (3, "one"),
        (None, "test"),
        (50, "a " * 12),
    ]
    texts = [*EDGE_CASE_TEXTS, "one", "two", "a test", "a " * 5_000 + "b one"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, 3, None, 90]
    check(texts, items, 10, 1, ids, term="own", position=1, doc_no=2, spans="own")


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "one")]), (["one"], [])])
def test_empty_tables(check, texts, items):
    check(texts, items, 10, 0)


def test_saved_index_is_reusable_without_python_udfs(
    spark, corpus, tmp_path, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    texts = ["x a b c y", "a c b", None]
    items = [(1, "a b c"), (2, "y z")]
    PhraseIndex.build(corpus(texts)).save(str(tmp_path))
    result_df = find_contamination(
        PhraseIndex.load(spark, str(tmp_path)), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df) == list(
        reference_contamination(range(3), texts, items, 10, 0)
    )
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_drop_contaminated_preserves_clean_documents(spark, corpus):
    docs = corpus(["a b c", "a b x c", "c", "a b c"], [1, 2, 3, None], n_words="own")
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "a b c")]), slop=1)
    assert collect_sorted_rows(clean_df) == [(None, "a b c", "own"), (3, "c", "own")]
