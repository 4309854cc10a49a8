"""Test per-word encoding, BPE round trips and token counts against direct tokenizer output."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from backtrail.llm import bpe
from backtrail.llm.token_counts import apply_edits, count_tokens, with_edits
from backtrail.llm.tokenizer import WordEncoder, load_tokenizer
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [*"ab Z  \n\t'.,!|é́  \u0085\x1c7😀İ", "'s", "'ll", "<|endoftext|>"]
EDITS_SCHEMA = "doc_id long, edit_no int, start int, end int, replacement string"


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_fuzz_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = WordEncoder(tokenizer).encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize("has_divider", [True, False])
def test_token_ids_are_stable_across_cache_hits_and_evictions(
    tokenizer, monkeypatch, has_divider
):
    if not has_divider:
        config = {**json.loads(tokenizer.to_str()), "added_tokens": []}
        tokenizer = type(tokenizer).from_str(json.dumps(config))
    monkeypatch.setattr("backtrail.llm.tokenizer._CACHED_BYTES", 20_000)
    rng = random.Random(4)
    encoder = WordEncoder(tokenizer)
    edge_cases = ["", "<|endof", "text|>", "<", "|>", "<|endoftext|>", "<|ENDOFTEXT|>"]
    words = [
        *edge_cases,
        *(make_fuzz_text(rng, 3) for _ in range(100)),
        *(f" w{n}" for n in range(900)),
    ]
    for batch_size in [0, 1, 300, 2, 700, 0, 50, 3_000, 5]:
        batch = rng.choices(words, k=batch_size)
        encoded = encoder.encode_words(pa.array(batch, pa.string()))
        assert encoded.to_pylist() == [encode_text(tokenizer, word) for word in batch]


def test_rejects_tokenizer_with_multiword_tokens(byte_tokenizer, tmp_path):
    phrase_tokenizer = type(byte_tokenizer).from_str(byte_tokenizer.to_str())
    phrase_tokenizer.add_tokens(["New York"])
    phrase_tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="across words"):
        load_tokenizer("phrases.json", str(tmp_path))


def test_round_trip_with_frequent_and_rare_words(corpus, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(120_000, 0),
        *(generate_prose(40, seed) for seed in range(60)),
    ]
    texts += [make_fuzz_text(rng, 30) for _ in range(300)]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (20, "same id"),
        (None, "no id"),
        (None, "nor I"),
    ]
    docs = corpus([text for _, text in rows], [n for n, _ in rows], words="x", word="y")
    encoded = bpe.encode(docs, tokenizer, frequent_words=25).withColumn(
        "key", col("ids")
    )
    expected = [(n, encode_text(tokenizer, text)) for n, text in rows]
    assert collect_sorted_rows(
        bpe.decode(encoded, tokenizer), "doc_id", "key", "decoded"
    ) == sort_rows(
        (n, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in expected
    )


def test_decode_skips_out_of_vocabulary_ids(spark, byte_tokenizer):
    rows = [([64, None, 10**6, -1, 65],), (None,), ([],)]
    decoded = bpe.decode(spark.createDataFrame(rows, "ids array<int>"), byte_tokenizer)
    assert collect_sorted_rows(decoded) == [("",), ("",), ("ab",)]


def test_token_counts_match_tokenizer_after_random_edits(spark, corpus, tokenizer):
    rng, edits = random.Random(2), []
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_fuzz_text(rng, 400) for _ in range(60)),
        generate_prose(900, 1),
    ]
    edited = [text or "" for text in texts]
    for edit_no in range(25):
        for doc_id, text in enumerate(edited):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 0, 1, 2, 9, 150]), len(text))
            replacement = make_fuzz_text(rng, rng.choice([0, 1, 3, 600]))
            edits.append((doc_id, edit_no, start, end, replacement))
            edited[doc_id] = text[:start] + replacement + text[end:]
    edits_df = spark.createDataFrame(edits, EDITS_SCHEMA)
    counts_df = count_tokens(corpus(texts, tree="clashes"), tokenizer)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (n, len(encode_text(tokenizer, text))) for n, text in enumerate(texts)
    ]
    for predicate in ("edit_no < 10", "edit_no >= 10"):
        counts_df = apply_edits(
            with_edits(counts_df, edits_df.filter(predicate)), tokenizer
        )
    assert collect_sorted_rows(counts_df, "doc_id", "text", "n_tokens") == [
        (n, text, len(encode_text(tokenizer, text))) for n, text in enumerate(edited)
    ]


def test_apply_edits_is_incremental_and_handles_edge_cases(
    spark, corpus, byte_tokenizer
):
    long_text = generate_prose(50_000, 3)
    edits = [
        *[(0, 1, 100_000, 100_003, "new")] * 2,
        (1, 1, -5, 1, None),
        (1, 2, 99, None, "!"),
        (1, 3, None, 2, "ignored"),
        (1, 4, 1, 0, "-"),
        (9, 1, 0, 0, "unknown document"),
    ]
    counts_df = count_tokens(
        corpus([long_text, "abc", "untouched", "old"]), byte_tokenizer
    )
    stale_df = counts_df.withColumn(
        "text", expr("if(doc_id = 3, 'changed elsewhere', text)")
    )
    result = apply_edits(
        with_edits(stale_df, spark.createDataFrame(edits, EDITS_SCHEMA)), byte_tokenizer
    )
    _, texts, counts, encoded_chars = zip(
        *collect_sorted_rows(result, "doc_id", "text", "n_tokens", "encoded_chars")
    )
    edited_text = f"{long_text[:100_000]}new{long_text[100_003:]}"
    assert texts == (edited_text, "b-c!", "untouched", "changed elsewhere")
    assert list(counts) == [len(encode_text(byte_tokenizer, text)) for text in texts]
    assert 0 < encoded_chars[0] < 400 and encoded_chars[2] == 0


def test_empty_tables(corpus, byte_tokenizer):
    assert (
        bpe.decode(bpe.encode(corpus([]), byte_tokenizer), byte_tokenizer).collect()
        == []
    )
    counts_df = count_tokens(corpus([]), byte_tokenizer)
    edits_df = counts_df.sparkSession.createDataFrame([], EDITS_SCHEMA)
    assert counts_df.collect() == []
    assert apply_edits(with_edits(counts_df, edits_df), byte_tokenizer).collect() == []
